"""Size-checked lookup joins give the same rows whichever branch is taken."""

from panelcast.operators.joins import join_small


def test_broadcast_and_fallback_agree(spark):
    big = spark.createDataFrame([(i, ["SP", "RJ", "SP", None][i % 4]) for i in range(200)], "id long, state string")
    small = spark.createDataFrame([("SP", 1), ("RJ", 2), ("BA", 3)], "state string, code int")
    broadcast = join_small(big, small, "state", "left")
    shuffled = join_small(big, small, "state", "left", max_rows=1)
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    def rows(df):
        return sorted((r.id, r.state or "", r.code or 0) for r in df.collect())

    assert rows(broadcast) == rows(shuffled)
    assert broadcast.where("code IS NULL").count() == 50
