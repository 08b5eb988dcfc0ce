"""SparkSession setup and performance tuning. These settings do not affect job results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    # Optimize skewed joins even when it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which the widest projections would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Batches and iterations repeat the same stages, so cache and reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the call site of every column expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "termbook", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_SPARK_CONFIG`, overridden by ``config``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=DEFAULT_SPARK_CONFIG | dict(config or {}))
        .getOrCreate()
    )


def local_config(cores: int | str = "*", memory: str = "4g") -> dict[str, str]:
    """Return local-mode config for small tables, where memory allocation is a major cost."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": f"-Xms{memory} -XX:+UseParallelGC -XX:+AlwaysPreTouch"
        " -XX:+UseTransparentHugePages",
        "spark.buffer.pageSize": "2m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
