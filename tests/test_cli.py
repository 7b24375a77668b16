"""End-to-end CLI tests, from raw JSON exports to recommendation responses."""

import json
import logging
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from tastegrid import cli
from tastegrid.plans.profiling.queries import user_lookup
from tastegrid.sources.schemas import BUSINESS_DETAILS, ENTITIES
from tastegrid.sources.versions import read_table
from tests.support import (
    assert_same_rows,
    parquet_files,
    physical_plan,
    rows_of,
    sql_rows,
    watching_writes,
    write_rows,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("commands")


@pytest.fixture(scope="module")
def run(spark, folder):
    """Yield a function that runs a CLI command, expanding ``~`` to the temporary folder."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda name: spark)
        yield lambda command: cli.main(
            [arg.replace("~", str(folder)) for arg in command.split()]
        )


@pytest.fixture(scope="module")
def export(folder, sample):
    (folder / "export").mkdir()
    for entity in ENTITIES:
        sql = (
            f"SELECT line FROM export_lines WHERE entity = '{entity}' ORDER BY line_id"
        )
        text = "\n".join(line for (line,) in sql_rows(sql, sample))
        (folder / "export" / f"{entity}.json").write_text(text, encoding="utf-8")


@pytest.fixture(scope="module")
def dataset(run, folder, export):
    for entity in "review", "user", "business":
        run(
            f"convert ~/export/{entity}.json ~/{entity} --id-column {entity}_id --files 2"
        )
    run("dataset ~/review ~/user ~/business ~/dataset --files 3")
    return pq.read_table(folder / "dataset").to_pylist()


@pytest.fixture(scope="module")
def busiest_user(dataset):
    return Counter(row["user_id"] for row in dataset).most_common(1)[0][0]


def test_dataset_preserves_ids_from_converted_tables(dataset, folder):
    assert len(parquet_files(folder / "dataset")) == 3
    assert len({row["review_id_numeric"] for row in dataset}) == len(dataset) > 1000
    for entity in "review", "user", "business":
        id_col, numeric_col = f"{entity}_id", f"{entity}_id_numeric"
        id_map = {
            row[numeric_col]: row[id_col]
            for row in pq.read_table(folder / entity).to_pylist()
        }
        assert all(id_map[row[numeric_col]] == row[id_col] for row in dataset)


def test_trained_model_serves_single_and_batch_requests(
    run, folder, busiest_user, capsys, caplog
):
    caplog.set_level(logging.INFO, "tastegrid")
    run("train ~/dataset ~/model --ranks 3 --iterations 3 --penalties 0.2 50")
    assert "best: rank 3, 3 iterations, penalty 0.2" in caplog.text

    capsys.readouterr()
    run(f"ask --count 4 --exclude-seen -- ~/model ~/business ~/dataset {busiest_user}")
    response = json.loads(capsys.readouterr().out)
    assert [tuple(entry) for entry in response] == [BUSINESS_DETAILS] * 4

    requests = [
        {"request_id": 1, "user_id": busiest_user, "count": 4},
        {"request_id": 2},
    ]
    write_rows(folder / "requests" / "0.parquet", "rec_requests", requests)
    run(
        "recommend ~/model ~/business ~/dataset ~/requests ~/answers --json --exclude-seen"
    )
    responses = (
        pq.read_table(folder / "answers").sort_by("request_id")["response"].to_pylist()
    )
    assert list(map(json.loads, responses)) == [response, []]


def test_imported_model_matches_mllib_recommendation_scores(
    spark, run, folder, busiest_user
):
    columns = {
        "userCol": "user_id_numeric",
        "itemCol": "business_id_numeric",
        "ratingCol": "stars",
    }
    ratings_df = spark.read.parquet(f"{folder}/dataset").dropna(subset="stars")
    model = ALS(maxIter=2, seed=1, **columns).fit(ratings_df)
    model.save(f"{folder}/mllib")
    expected = model.recommendForUserSubset(
        ratings_df.filter(ratings_df.user_id == busiest_user), 5
    ).first()

    request = {"request_id": 1, "user_id": busiest_user, "count": 5}
    write_rows(folder / "request" / "0.parquet", "rec_requests", [request])
    run("import-model ~/mllib ~/dataset ~/imported")
    run("recommend ~/imported ~/business ~/dataset ~/request ~/list")
    scores = pq.read_table(folder / "list").sort_by("rec_rank")["score"].to_pylist()
    assert scores == pytest.approx(
        [rec.rating for rec in expected.recommendations], abs=1e-5
    )


def test_all_command_runs_pipeline_and_saves_servable_model(
    spark, run, folder, export, capsys
):
    run("all ~/export ~/run --count 2")
    recs_df = read_table(spark, f"{folder}/run/recommendations")
    assert {row["count"] for row in recs_df.groupBy("user_id").count().collect()} == {2}

    top_rec = recs_df.filter("rec_rank = 1").first()
    capsys.readouterr()
    run(
        f"ask --count 1 -- ~/run/model ~/run/businesses ~/run/ratings {top_rec.user_id}"
    )
    assert [entry["name"] for entry in json.loads(capsys.readouterr().out)] == [
        top_rec.name
    ]

    expected_df = read_table(spark, f"{folder}/run/reviewers").filter(
        F.col("user_id") == top_rec.user_id
    )
    actual_df = user_lookup(spark, f"{folder}/run", top_rec.user_id)
    assert_same_rows(actual_df, rows_of(expected_df.select(actual_df.columns)))


def test_ingested_batch_supports_training_serving_and_profiling(
    spark, run, folder, export, sample, capsys
):
    run(f"deliver {sample} ~/export ~/store")
    run(
        "train ~/store/ratings ~/store/model --ranks 3 --iterations 2 --penalties 0.2 --folds 2"
    )
    run("fit ~/store/ratings ~/store/model --rank 3 --iterations 1 --solver joins")
    new_user = (
        read_table(spark, f"{folder}/store/ratings")
        .sort(F.desc("user_id_numeric"))
        .first()
    )

    capsys.readouterr()
    plans = []
    with watching_writes(lambda df, _: plans.append(physical_plan(df))):
        run(
            f"ask -- ~/store/model ~/store/businesses ~/store/ratings {new_user.user_id}"
        )
    assert len(json.loads(capsys.readouterr().out)) == 5
    assert f"EqualTo(user_id,{new_user.user_id})" in plans[0]

    run(f"profile ~/store ~/profiles --user-id={new_user.user_id}")
    profiles = pq.read_table(folder / "profiles" / "user_profiles")
    assert set(profiles["user_id_numeric"].to_pylist()) == {new_user.user_id_numeric}
    histogram = pq.read_table(folder / "profiles" / "star_histogram")["n"].to_pylist()
    assert sum(histogram) == read_table(spark, f"{folder}/store/ratings").count()


def test_query_command_accepts_parameters(run, folder, sample):
    run(f"query top_reviewers {sample} ~/top --set count=3 --files 1")
    assert sorted(pq.read_table(folder / "top")["place"].to_pylist()) == [1, 2, 3]
