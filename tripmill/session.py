"""Spark session setup for the CLI. Library functions accept any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

_DIAGNOSTIC_COMMANDS = "com.sun.management:type=DiagnosticCommand"


def build_session(app_name: str = "tripmill") -> SparkSession:
    """Return a session; master, memory and `spark.checkpoint.dir` come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def trim_native_heap(spark: SparkSession) -> bool:
    """Release the driver JVM's freed native memory to the operating system.

    The C allocator retains freed memory in its arenas, where it still counts against a container's
    limit. This is a one-off equivalent of `-XX:TrimNativeHeapInterval` for sessions started without
    that option. Return False if the JVM does not support the command.
    """
    jvm = spark.sparkContext._jvm
    new_array = spark.sparkContext._gateway.new_array
    lang = jvm.java.lang
    arguments = new_array(lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(_DIAGNOSTIC_COMMANDS)
    arguments[1] = "systemTrimNativeHeap"
    # The MBean server's implementation class is JVM-internal, so call it through its interface.
    methods = lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke.invoke(
            lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
    except (Py4JError, PySparkException):
        return False
    return True


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
