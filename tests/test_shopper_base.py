"""Monthly moves between segments on hand-built versions."""

from datetime import date

from tidemark.plans.shopper_base import monthly_moves


def test_only_the_state_at_the_turn_of_a_month_counts(spark):
    rows = [(1, "smb", "2024-01-31 23:59:59"), (1, None, "2024-02-01 00:00:00"),  # leaves smb in February
            (2, "smb", "2024-01-05 00:00:00"), (2, "staff", "2024-01-06 00:00:00"),  # never smb at a month's end
            (2, "smb", "2024-03-01 10:00:00"), (2, "staff", "2024-03-02 10:00:00"),  # back before the month ends
            (2, "staff", "2024-03-02 10:00:00")]
    versions = spark.createDataFrame(rows, "shopper_id bigint, segment string, t string").selectExpr(
        "shopper_id", "segment", "cast(t as timestamp) as updated_ts")
    got = {tuple(r) for r in monthly_moves(versions).collect()}
    assert got == {(date(2024, 1, 1), "smb", 1, 0, 0), (date(2024, 1, 1), "staff", 1, 0, 0),
                   (date(2024, 2, 1), "unknown", 0, 1, 0), (date(2024, 2, 1), "smb", 0, 0, 1)}
