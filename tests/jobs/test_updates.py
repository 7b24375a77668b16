from collections import Counter, defaultdict
from statistics import fmean

from tastegrid.plans.training import queries
from tests.brute_force import solve_ridge_vectors, transpose_ratings
from tests.support import assert_same_rows, read_ratings, read_stored_vectors

KNOWN_BUSINESS = "business_id IN (SELECT business_id FROM business_factors)"
MISSING_USER = "user_id NOT IN (SELECT user_id FROM user_factors)"


def test_als_refresh_warm_starts_from_stored_vectors(either_session, odd):
    ratings = read_ratings(odd, KNOWN_BUSINESS)
    vectors = {"business": read_stored_vectors(odd, "business")}
    for _ in range(3):
        vectors["user"] = solve_ridge_vectors(ratings, vectors["business"])
        vectors["business"] = solve_ridge_vectors(
            transpose_ratings(ratings), vectors["user"]
        )
    expected = [
        (side, key, component, weight)
        for side, side_vectors in vectors.items()
        for key, vector in side_vectors.items()
        for component, weight in enumerate(vector.tolist(), start=1)
    ]
    assert_same_rows(queries.als_warm_refresh(either_session, odd), expected)


def test_fold_in_matches_ridge_solution_for_missing_users(
    either_session, either_folder
):
    ratings = read_ratings(either_folder, f"{KNOWN_BUSINESS} AND {MISSING_USER}")
    counts = Counter(user for user, *_ in ratings)
    vectors = solve_ridge_vectors(
        ratings, read_stored_vectors(either_folder, "business")
    )
    expected = [
        (user, component, counts[user], weight)
        for user, vector in vectors.items()
        for component, weight in enumerate(vector.tolist(), start=1)
    ]
    assert expected
    assert_same_rows(queries.fold_in_users(either_session, either_folder), expected)


def test_biases_are_alternating_damped_means(either_session, odd):
    ratings = read_ratings(odd)
    mean = fmean(stars for *_, stars in ratings)

    def compute_biases(rows, fixed_biases):
        residuals = defaultdict(list)
        for key, other_key, stars in rows:
            residuals[key].append(stars - mean - fixed_biases[other_key][1])
        return {
            key: (len(values), sum(values) / (len(values) + 10))
            for key, values in residuals.items()
        }

    biases = {"user": defaultdict(lambda: (0, 0.0))}
    for _ in range(10):
        biases["business"] = compute_biases(transpose_ratings(ratings), biases["user"])
        biases["user"] = compute_biases(ratings, biases["business"])
    expected = [
        (side, key, *row)
        for side, side_biases in biases.items()
        for key, row in side_biases.items()
    ]
    assert_same_rows(queries.bias_baseline(either_session, odd), expected)
