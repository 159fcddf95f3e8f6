"""Tests for corpus jobs that have a SQL equivalent, run on sample and edge-case data."""

import duckdb
import pytest

from tests.llm.corpus import edge_case_rows
from tests.support.assertions import assert_table
from tests.support.tables import table
from tripclock.llm import jobs, jobs_sql

REFERENCE_QUERIES = {
    jobs.filter_urls: jobs_sql.URL_VERDICTS_SQL,
    jobs.group_near_duplicates: jobs_sql.NEAR_DUPLICATE_GROUPS_SQL,
    jobs.find_contamination: jobs_sql.BENCHMARK_HITS_SQL,
    jobs.audit_filter_orders: jobs_sql.FILTER_ORDER_COUNTS_SQL,
}

URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://COM",
        "http://com/",
        "http://notexample.com/en/x",
    ),
    *(
        "HTTP://WWW.Example.COM/en/?a=http://x.net/es/",
        "x://a.www.example.com/en/",
        "x://example.com/EN/",
    ),
    *(
        "x://a.net/es",
        "x://a.net/es/\n#/fr/",
        "x://a.net?/es/",
        "x://a.net:80/es/",
        "x://É.NET/fr/é",
        "x://.net/fr/",
    ),
]


@pytest.fixture(params=["sample", "odd"])
def folder(request, spark, sample, tmp_path) -> str:
    if request.param == "sample":
        return sample.folder
    texts = {doc_id: text for doc_id, text in edge_case_rows() if doc_id is not None}
    texts |= {1: "One two", 2: "one\tTWO", 3: "one two three", 4: "one, two; three"}
    # Boundary cases on both sides of each audited filter's threshold.
    distinct_words = [f"w{n}" for n in range(65)]
    texts |= {
        5: "\x0b".join(distinct_words[:50]),
        6: " \x0c".join(distinct_words[:49]),
        7: "\xa0".join(distinct_words),
    }
    texts |= {
        8: " ".join(distinct_words + ["w0"] * 35),
        9: " ".join(distinct_words + ["w0"] * 36),
        10: "A" + "😀" * 19,
    }
    texts |= {11: "A" + "É" * 18, 12: "a|b", 13: "a|b"}
    docs = [
        (doc_id, text, (None, "", "web", "Web")[doc_id % 4])
        for doc_id, text in texts.items()
    ]
    items = [
        (10, "ONE two"),
        (9, "two"),
        (9, "three"),
        (3, None),
        (4, "..."),
        (5, texts[1007]),
        (6, texts[1006][:900]),
    ]
    tables = {
        "documents": table(spark, "doc_id long, text string, source string", docs),
        "labels": table(
            spark,
            "doc_id long, quality int, toxic int",
            [(n, n % 2, n % 3 or None) for n in range(1005)],
        ),
        "benchmark": table(spark, "item_id long, text string", items),
        "pages": table(spark, "page_id long, url string", enumerate(URLS)),
    }
    for name, df in tables.items():
        df.toPandas().to_parquet(tmp_path / f"{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, folder, job):
    conn = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages"):
        conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    assert_table(job(spark, folder), conn.sql(REFERENCE_QUERIES[job]).to_arrow_table())
