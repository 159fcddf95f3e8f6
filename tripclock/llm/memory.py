"""Driver memory management for long-running jobs in small containers."""

from __future__ import annotations

import gc
import logging

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


def release_planning_memory(spark: SparkSession) -> bool:
    """Release driver memory freed by earlier queries to the operating system.

    Planning many queries keeps the JIT compiler busy, and the C allocator retains the memory that
    the compiler frees. This is native memory, so no Spark setting limits it. Data and results are
    unaffected. Returns False if the JVM can't trim its native heap.
    """
    # Python reference cycles keep finished query plans alive in the JVM.
    gc.collect()
    pa.default_memory_pool().release_unused()
    jvm = spark._jvm
    try:
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        invoke_args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
        invoke_args[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        invoke_args[1] = "systemTrimNativeHeap"
        # Use reflection: Py4J resolves methods on the concrete class, but only the MBeanServer interface is public.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getMethods()
        (invoke_method,) = (
            method for method in methods if method.getName() == "invoke"
        )
        _log.debug(invoke_method.invoke(mbean_server, invoke_args))
    except Py4JError as error:
        _log.debug("the native heap was not trimmed: %s", error)
        return False
    return True
