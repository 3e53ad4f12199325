from layover.llm.tables import tiled_join
from layover.operators.frames import Workspace
from tests.support import collect_sorted


def test_tiled_join_matches_inner_join_with_skew_on_either_side(spark):
    def make_df(value_column: str, key_counts: dict):
        rows = [
            (key, i // 2) for key, count in key_counts.items() for i in range(count)
        ]
        return spark.createDataFrame(rows, f"key string, {value_column} long")

    left = make_df(
        "a", {"both": 60, "left": 60, "right": 2, "few": 3, "alone": 60, None: 60}
    )
    right = make_df("b", {"both": 60, "left": 2, "right": 60, "few": 3, None: 60})
    with Workspace(spark) as workspace:
        assert collect_sorted(
            tiled_join(workspace, left, right, ["key"], 10)
        ) == collect_sorted(left.join(right, "key"))
        assert tiled_join(workspace, left, right.limit(0), ["key"], 10).isEmpty()
