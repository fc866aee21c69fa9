"""Models beat simple baselines on held-out data, with no leakage into training."""

import datetime
import math
import statistics
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest

from lodgelens.plans.learning import jobs
from lodgelens.plans.learning.recommendations import GLOBAL_POPULARITY_WEIGHT
from lodgelens.plans.learning.room_types import ROOM_TYPES
from tests import awkward, brute_force
from tests.comparing import (
    DEFINITIONS,
    assert_rows_equal,
    run_query,
    collect_sorted_rows,
)
from tests.metrics import capture_operator_metrics


def price_error_ratio(spark, data_dir):
    """Return the ratio of the model's held-out error to that of a median baseline."""
    rows = jobs.price_model(spark, data_dir).collect()
    assert sorted((row.id,) for row in rows) == sorted(
        run_query(data_dir, "SELECT id FROM listings")
    )
    assert all(0 < row.predicted_price < math.inf for row in rows)
    priced = [row for row in rows if (row.price or 0) > 0]
    median = statistics.median(row.price for row in priced if not row.held_out)
    test_set = [row for row in priced if row.held_out]
    error = sum(abs(math.log(row.predicted_price / row.price)) for row in test_set)
    return error / sum(abs(math.log(median / row.price)) for row in test_set)


def room_type_accuracy_gain(spark, data_dir):
    """Return the model's held-out accuracy minus that of a majority-class baseline."""
    rows = jobs.room_type_classifier(spark, data_dir).collect()
    texts = dict(run_query(data_dir, "SELECT id, description FROM listings"))
    assert len(rows) == len(texts) and {row.predicted_room_type for row in rows} <= set(
        ROOM_TYPES
    )
    text_predictions = {(texts[row.id], row.predicted_room_type) for row in rows}
    assert len(text_predictions) == len(set(texts.values()))
    labelled = [row for row in rows if row.room_type in ROOM_TYPES]
    majority_class = statistics.mode(
        row.room_type for row in labelled if not row.held_out
    )
    return statistics.mean(
        (row.predicted_room_type == row.room_type) - (majority_class == row.room_type)
        for row in labelled
        if row.held_out
    )


def neighbourhood_accuracy_gain(spark, data_dir):
    """Return the model's held-out accuracy minus that of a nearest-neighbour baseline."""
    located = f"({DEFINITIONS['located_listings']})"
    examples = run_query(
        data_dir,
        f"""SELECT DISTINCT id, neighbourhood, l.city, latitude, longitude
            FROM {located} l JOIN neighbourhood_labels USING (id)
            WHERE neighbourhood <> '' ORDER BY ALL""",
    )
    train_set = [row for row in examples if row[0] % 5]
    predicted = {
        row[0]: row[2]
        for row in jobs.neighbourhood_classifier(spark, data_dir).collect()
    }
    cities = {row[2] for row in train_set} - {None}
    listings = run_query(data_dir, f"SELECT id, city FROM {located}")
    assert predicted.keys() == {listing for listing, city in listings if city in cities}
    assert set(predicted.values()) <= {row[1] for row in train_set}
    test_set = [row for row in examples if row[0] % 5 == 0 and row[0] in predicted]
    distances = brute_force.distances_km(
        [row[3:] for row in test_set], [row[3:] for row in train_set]
    )
    return statistics.mean(
        (predicted[row[0]] == row[1]) - (train_set[nearest_idx][1] == row[1])
        for row, nearest_idx in zip(test_set, distances.argmin(axis=1))
    )


def count_recommendation_hits(spark, data_dir):
    """Return hit counts on post-cutoff bookings for the model and a popularity baseline."""
    bookings_sql = """
        SELECT reviewer_id, listing_id, min(date) < DATE '2016-07-01' FROM reviews
        WHERE reviewer_id IS NOT NULL AND date IS NOT NULL
          AND listing_id IN (SELECT id FROM listings)
        GROUP BY ALL"""
    train_set = defaultdict(set)
    test_set = defaultdict(set)
    recs = defaultdict(list)
    for guest, listing, before_cutoff in run_query(data_dir, bookings_sql):
        (train_set if before_cutoff else test_set)[guest].add(listing)
    for guest, rank, listing in sorted(
        jobs.guest_recommendations(spark, data_dir).collect()
    ):
        recs[guest].append(listing)
        assert rank == len(recs[guest])
    guest_counts = Counter(
        listing for booked in train_set.values() for listing in booked
    )
    by_popularity = sorted(
        guest_counts, key=lambda listing: (-guest_counts[listing], listing)
    )
    assert recs.keys() == train_set.keys()
    hits = baseline_hits = 0
    for guest, booked in train_set.items():
        unseen = {
            listing
            for listing in recs[guest]
            if listing in guest_counts and listing not in booked
        }
        assert (
            len(unseen) == len(recs[guest]) == min(10, len(by_popularity) - len(booked))
        )
        hits += len(unseen & test_set[guest])
        baseline_recs = islice(
            (listing for listing in by_popularity if listing not in booked), 10
        )
        baseline_hits += len(test_set[guest].intersection(baseline_recs))
    return hits, baseline_hits


def segment_quality(spark, data_dir):
    """Return the unexplained variance ratio and share of listings nearest their own centroid."""
    rows = jobs.amenity_segments(spark, data_dir).collect()
    amenity_pairs = set(run_query(data_dir, DEFINITIONS["amenity_sets"]))
    amenities = sorted({amenity for _, amenity in amenity_pairs})
    vectors = np.array(
        [[(row.id, name) in amenity_pairs for name in amenities] for row in rows], float
    )
    segments = np.array([row.segment for row in rows])
    segment_ids = sorted(set(segments))
    assert set(segment_ids) <= set(range(8))
    assert len({(*v, s) for v, s in zip(vectors, segments)}) == len(
        {(*v,) for v in vectors}
    )
    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in segment_ids]
    )
    sq_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    sq_errors = sq_distances[
        np.arange(len(rows)), np.searchsorted(segment_ids, segments)
    ]
    assert [row.squared_distance for row in rows] == pytest.approx(sq_errors, abs=1e-9)
    assert [row.n_amenities for row in rows] == vectors.sum(axis=1).tolist()
    unexplained_ratio = sq_errors.sum() / ((vectors - vectors.mean(axis=0)) ** 2).sum()
    return unexplained_ratio, np.mean(sq_errors <= sq_distances.min(axis=1) + 1e-9)


def test_price_model_beats_median_baseline(spark, small_dir):
    assert price_error_ratio(spark, small_dir) <= 0.75


def test_room_type_classifier_beats_majority_class_baseline(spark, small_dir):
    assert room_type_accuracy_gain(spark, small_dir) >= 0.15


def test_neighbourhood_classifier_is_no_worse_than_nearest_neighbour(spark, medium_dir):
    assert neighbourhood_accuracy_gain(spark, medium_dir) >= 0


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    hits, baseline_hits = count_recommendation_hits(spark, medium_dir)
    assert hits >= 1.1 * baseline_hits


def test_segments_explain_amenity_variance(spark, either_dir):
    unexplained_ratio, nearest_centroid_share = segment_quality(spark, either_dir)
    assert unexplained_ratio <= 0.87 and nearest_centroid_share >= 0.9


def test_fewer_amenity_sets_than_segments(spark, tmp_path):
    listings = [
        {"id": n, "amenities": text}
        for n, text in enumerate(["{TV}", "{tv}", "{TV,Gym}"])
    ]
    data_dir = awkward.write_folder(tmp_path, {"listings": listings})
    rows = sorted(jobs.amenity_segments(spark, data_dir).collect())
    assert rows[0].segment == rows[1].segment != rows[2].segment


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "check",
    [
        price_error_ratio,
        room_type_accuracy_gain,
        neighbourhood_accuracy_gain,
        count_recommendation_hits,
    ],
)
def test_results_are_well_formed_on_edge_case_data(spark, awkward_dir, check):
    check(spark, awkward_dir)


@pytest.fixture(scope="module")
def tampered_dir(tmp_path_factory):
    """Write the edge-case dataset, altering all data that must not leak into training."""
    tables = awkward.generate_tables()
    for listing in tables["listings"]:
        if listing["id"] % 5 == 0:
            listing["price"] = "$9,999.00"
        listing["number_of_reviews"] = listing["reviews_per_month"] = float(
            listing["id"] % 7
        )
    for label in tables["neighbourhood_labels"]:
        if label["id"] % 5 == 0:
            label["neighbourhood"] = "Leak"
    cutoff = jobs.DEFAULT_CUTOFF
    tables["reviews"] = [
        r for r in tables["reviews"] if (r["date"] or datetime.date.max) < cutoff
    ]
    return awkward.write_folder(tmp_path_factory.mktemp("tampered"), tables)


@pytest.mark.parametrize(
    "job", [jobs.price_model, jobs.neighbourhood_classifier, jobs.guest_recommendations]
)
def test_held_out_data_does_not_affect_predictions(
    spark, awkward_dir, tampered_dir, job
):
    expected = collect_sorted_rows(job(spark, awkward_dir).drop("price"))
    assert_rows_equal(job(spark, tampered_dir).drop("price"), expected)


def test_held_out_room_types_do_not_leak_into_training(spark, tmp_path):
    def make_listing(i):
        if i % 5 == 0:
            return {"id": i, "description": "secret", "room_type": "Shared room"}
        room_type, word = [("Entire home/apt", "house"), ("Private room", "spare")][
            i % 3 == 0
        ]
        return {"id": i, "description": word, "room_type": room_type}

    data_dir = awkward.write_folder(
        tmp_path, {"listings": [make_listing(n) for n in range(300)]}
    )
    for row in jobs.room_type_classifier(spark, data_dir).collect():
        assert row.predicted_room_type == (
            "Entire home/apt" if row.held_out else row.room_type
        )


def test_topics_recover_neighbourhood_themes(spark, tmp_path):
    rng = np.random.default_rng(5)
    themes = ("beach", "forest", "city")
    listings = [
        {
            "id": i,
            "latitude": 0.5,
            "longitude": i % 3 + 0.5,
            "description": " ".join(
                f"the {themes[i % 3]}{n}" for n in rng.choice(30, 15)
            ),
        }
        for i in range(300)
    ]
    listings.append({"id": -1, "latitude": 0.5, "longitude": 0.5, "description": None})
    boundaries = [
        {
            "feature_idx": x,
            "neighbourhood": theme,
            "coordinates": [[awkward.square(x, 0, 1)]],
        }
        for x, theme in enumerate(themes)
    ]
    data_dir = awkward.write_folder(
        tmp_path, {"listings": listings, "boundaries": boundaries}
    )
    rows = jobs.description_topics(spark, data_dir, n_topics=4).collect()
    for theme in themes:
        topics = [row for row in rows if row.neighbourhood == theme]
        assert [row.n_listings for row in topics] == [100] * 4
        assert sum(row.share for row in topics) == pytest.approx(1)
        matching = [
            row
            for row in topics
            if all(term.startswith(theme) for term in row.top_terms.split())
        ]
        assert sum(row.share for row in matching) > 0.8


def test_topics_include_neighbourhood_with_rare_language(spark, tmp_path):
    texts = [f"flat near park{i % 9}" for i in range(397)] + ["flat", "дом", "у моря"]
    listings = [
        {
            "id": i,
            "description": text,
            "latitude": 0.5,
            "longitude": text.isascii() + 0.5,
        }
        for i, text in enumerate(texts)
    ]
    boundaries = [
        {
            "feature_idx": 0,
            "neighbourhood": "Bay",
            "coordinates": [[awkward.square(0, 0, 1)]],
        }
    ]
    data_dir = awkward.write_folder(
        tmp_path, {"listings": listings, "boundaries": boundaries}
    )
    topics = jobs.description_topics(spark, data_dir, n_topics=2)
    totals = topics.groupBy("neighbourhood", "n_listings").sum("share")
    assert_rows_equal(totals, [("Bay", 2, 1.0), ("", 398, 1.0)])


def test_lda_passes_are_batched_with_output_bounded_by_vocabulary(spark, tmp_path):
    listings = [
        {"id": n, "description": f"flat park{n % 9} view{n % 10}"} for n in range(2000)
    ]
    data_dir = awkward.write_folder(tmp_path, {"listings": listings, "boundaries": []})
    with capture_operator_metrics(spark, "MapInArrow") as pass_metrics:
        jobs.description_topics(spark, data_dir, n_topics=2)
    n_terms = 20
    n_tasks = spark.sparkContext.defaultParallelism
    assert len(pass_metrics) == 12
    assert all(
        n_terms < metric.n_rows <= (n_terms + 1) * n_tasks for metric in pass_metrics
    )


def test_segments_use_rare_amenities_in_large_vocabulary(spark, tmp_path):
    common = ",".join(f"common{n}" for n in range(4200))
    rare = [",".join(f"own{group}x{n}" for n in range(10)) for group in range(8)]
    listings = [{"id": n, "amenities": f"{common},{rare[n % 8]}"} for n in range(48)]
    data_dir = awkward.write_folder(tmp_path, {"listings": listings})
    rows = jobs.amenity_segments(spark, data_dir).collect()
    assert len({row.segment for row in rows}) == 8
    assert max(row.squared_distance for row in rows) == 0


def test_price_model_uses_rare_feature_in_large_vocabulary(spark, tmp_path):
    def make_listing(i):
        amenities = [f"usual{(i * 13 + n) % 600}" for n in range(26)]
        amenities += ["helipad"] * (i < 15)
        return {
            "id": i,
            "amenities": ",".join(amenities),
            "price": str(100 + 50 * (i < 15)),
        }

    data_dir = awkward.write_folder(
        tmp_path, {"listings": [make_listing(n) for n in range(600)]}
    )
    predicted = {
        row.id: row.predicted_price
        for row in jobs.price_model(spark, data_dir).collect()
    }
    assert predicted[5] > 1.1 * predicted[305]


def test_recommendations_match_brute_force_mixture_ranking(spark, small_dir):
    bookings = run_query(
        small_dir,
        """SELECT DISTINCT reviewer_id, listing_id, city
           FROM reviews r JOIN listings l ON l.id = listing_id
           WHERE reviewer_id IS NOT NULL AND date < DATE '2016-07-01'""",
    )
    guest_counts = Counter((listing, city) for _, listing, city in bookings)
    totals = Counter(city for _, _, city in bookings)
    affinities = defaultdict(Counter)
    for guest, listing, city in bookings:
        affinities[guest][city] += guest_counts[listing, city] ** -0.5
    booked = {booking[:2] for booking in bookings}
    recs = defaultdict(list)
    for guest, _, listing in sorted(
        jobs.guest_recommendations(spark, small_dir).collect()
    ):
        recs[guest].append(listing)
    for guest, affinity in affinities.items():
        scores = {
            listing: n
            * (affinity[city] / totals[city] + GLOBAL_POPULARITY_WEIGHT / len(bookings))
            for (listing, city), n in guest_counts.items()
            if (guest, listing) not in booked
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [scores[listing] for listing in recs[guest]] == pytest.approx(top_scores)
