"""Set operations on posting lists (sorted lists of distinct ids) using galloping merges.

Instead of scanning id by id, a merge uses exponential search to find the end of each run it can copy
or skip. Merging a short list with a long one therefore takes a number of comparisons that depends
mostly on the length of the short list.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from heapq import heapify, heappop, heappush


def galloping_search(ids: list[int], target: int, start: int) -> int:
    """Return the first index at or after ``start`` whose id is at least ``target``."""
    stride, size = 1, len(ids)
    while start + stride <= size and ids[start + stride - 1] < target:
        start, stride = start + stride, 2 * stride
    return bisect_left(ids, target, start, min(start + stride - 1, size))


def union(posting_lists: Sequence[list[int]]) -> list[int]:
    """Return the sorted union. Each step copies from the list with the smallest head up to the next smallest head."""
    heap = [
        (ids[0], list_index, 0) for list_index, ids in enumerate(posting_lists) if ids
    ]
    merged = []
    heapify(heap)
    while heap:
        head, list_index, start = heappop(heap)
        ids = posting_lists[list_index]
        end = galloping_search(ids, heap[0][0] + 1, start + 1) if heap else len(ids)
        merged += ids[start + 1 if merged and merged[-1] == head else start : end]
        if end < len(ids):
            heappush(heap, (ids[end], list_index, end))
    return merged


def difference(ids: list[int], excluded_ids: list[int]) -> list[int]:
    """Return the ``ids`` that are not in ``excluded_ids``."""
    result, start, excluded_index = [], 0, 0
    while start < len(ids) and (
        excluded_index := galloping_search(excluded_ids, ids[start], excluded_index)
    ) < len(excluded_ids):
        end = galloping_search(ids, excluded_ids[excluded_index], start)
        result += ids[start:end]
        start = (
            end + 1
            if end < len(ids) and ids[end] == excluded_ids[excluded_index]
            else end
        )
    return result + ids[start:]
