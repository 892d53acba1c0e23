"""Tests that merge-on-read applies large change sets to a wide table without shuffling its rows."""

import re
from collections import Counter
from dataclasses import replace

from txnrisk.schemas import LONG, TEXT, build_schema
from txnrisk.sources.versioned import VersionedTable


def test_wide_read_shuffles_only_keys_and_matches_standard_read(
    spark, tmp_path, no_broadcast
):
    schema = build_schema(id=LONG, payload=TEXT, part=LONG)
    table = VersionedTable(
        spark,
        str(tmp_path / "table"),
        schema,
        key=["id"],
        partition_by=["part"],
        wide=True,
    )

    def make_batch(step: int):
        """Build rows with keys ``step`` apart, including one null key and one duplicate key."""
        keys_df = spark.range(0, 10_000 + 9 * step, step, 1).union(
            spark.range(21, 22, 1, 1)
        )
        return keys_df.selectExpr(
            "nullif(id, 0) AS id", f"'step {step}' AS payload", "id % 2 AS part"
        )

    table.replace(make_batch(1))
    for step in (3, 7):
        table.upsert(make_batch(step), removed=spark.range(step + 1, step + 3, 1, 1))
        current_df = table.read()
        assert Counter(current_df.collect()) == Counter(
            replace(table, wide=False).read().collect()
        )
        plan = (
            current_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("Initial Plan")[0]
        )
        scan_plan, broadcast_plan = plan.split("BroadcastExchange")
        assert "Exchange" not in scan_plan and not re.search(
            r"payload#\d", broadcast_plan
        )
