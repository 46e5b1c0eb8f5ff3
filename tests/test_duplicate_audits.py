from collections import Counter

from kerbline.operators.duplicates import build_duplicate_audits

SCHEMA = "collision_id long, borough string"


def test_audits_distinguish_exact_duplicates_from_key_conflicts(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (2, "a"),
        (3, "a"),
        (3, None),
        (None, None),
        (None, None),
    ]
    audits = build_duplicate_audits(spark.createDataFrame(rows, SCHEMA))
    duplicate_rows = Counter(map(tuple, audits["surplus_duplicates"].collect()))
    duplicate_keys = Counter(map(tuple, audits["duplicate_keys"].collect()))
    assert duplicate_rows == {(2, "a"): 2, (None, None): 1}
    assert duplicate_keys == {(2, 3, 1): 1, (3, 2, 2): 1, (None, 2, 1): 1}


def test_empty_input_returns_empty_audits(spark):
    audits = build_duplicate_audits(spark.createDataFrame([], SCHEMA))
    assert all(audit_df.isEmpty() for audit_df in audits.values())
