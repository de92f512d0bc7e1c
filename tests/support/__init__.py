"""Shared test helpers for building small tables and comparing results."""

# The tests run thousands of tiny jobs, where the C2 JIT compiler costs more time than it saves.
TEST_JVM_CONFIG = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}
