"""The SparkSession shared across a test run. It stops when the process exits."""

from pyspark.sql import SparkSession

from casewatch.session import build_session


def build_test_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "8g",
        # Test jobs are tiny, so the JVM's optimising JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session
