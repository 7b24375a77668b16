import math
from collections import Counter, defaultdict

from tastegrid.plans.dataset.queries import fold_assign, train_test_split
from tests.support import (
    DATASET_SQL,
    HOLDOUT_CONDITION,
    assert_same_rows,
    rows_of,
    sql_rows,
)


def count_split_assignments(assignments):
    """Count distinct reviews per split or fold, both overall and by star rating."""
    reviews = set(assignments)
    assert len(reviews) == len(
        {review for review, *_ in reviews}
    ), "copies were separated"
    counts = defaultdict(Counter)
    for *_, stars, split in reviews:
        counts["all"][split] += 1
        counts[stars][split] += 1
    return counts.values()


def test_split_holds_out_ten_percent_of_reviews(spark, either_folder):
    assignments = rows_of(train_test_split(spark, either_folder))
    dataset_sql = f"SELECT review_id, user_id, business_id, stars FROM {DATASET_SQL}"
    assert_same_rows(
        [row[:-1] for row in assignments], sql_rows(dataset_sql, either_folder)
    )
    for counts in count_split_assignments(assignments):
        assert (
            abs(counts["test"] - counts.total() / 10)
            <= 1.5 * math.sqrt(counts.total()) + 1
        )


def test_training_ratings_are_balanced_across_folds(spark, either_folder):
    assignments = rows_of(fold_assign(spark, either_folder))
    training_sql = f"SELECT review_id, stars FROM {DATASET_SQL} WHERE stars NOTNULL AND NOT {HOLDOUT_CONDITION}"
    assert_same_rows(
        [row[:-1] for row in assignments], sql_rows(training_sql, either_folder)
    )
    for counts in count_split_assignments(assignments):
        for fold in range(3):
            assert (
                abs(counts[fold] - counts.total() / 3)
                <= 2.2 * math.sqrt(counts.total()) + 1
            )


def test_assignments_depend_only_on_seed(spark, huge, odd):
    for assign in train_test_split, fold_assign:
        baseline = Counter(rows_of(assign(spark, odd)))
        assert Counter(rows_of(assign(huge, odd))) == baseline
        assert Counter(rows_of(assign(spark, odd, seed=1))) != baseline
