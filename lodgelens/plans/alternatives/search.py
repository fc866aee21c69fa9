"""Search for alternatives to a requested listing, called the anchor.

Requests follow the ``lodgelens.schemas.STAY_REQUESTS`` schema. A request whose anchor is unknown or
has no price or coordinates returns no rows and doesn't affect other requests.
Queries are deduplicated by a hash of their search criteria (the ``question`` column) rather than
by anchor, so identical units in a building share a single search.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.concurrency import run_concurrently
from lodgelens.functions.amenities import (
    count_common,
    normalized_name_hashes,
    common_count_upper_bound,
    signature,
)
from lodgelens.functions.sphere import KM_PER_DEGREE, POSITION, TOLERANCE, is_located
from lodgelens.operators.joins import lookup_join, join_results, repartition_if_small
from lodgelens.operators.radius import radius_join
from lodgelens.operators.ranking import aggregate_preceding, range_slice, top_k
from lodgelens.plans.availability.days import (
    arrival_masks,
    bit_of,
    block_of,
    explode_dates,
    mask_includes,
)
from lodgelens.workspace import materialize

_SEARCH_COLUMNS = ("centre_lat", "centre_lon", "radius_km", "room_type", "price_cap")
_QUERY_COLUMNS = (*_SEARCH_COLUMNS, "date", "wanted")
_SCORE_COLUMN = "number_of_common_amenities"
_RANKING_COLUMNS = (_SCORE_COLUMN, "name", "distance", "price")
_EQUIVALENCE_KEY = (*POSITION, "room_type", "price", "amenities")

FLOORS_PAY_ABOVE = 200
"""Number of nearby queries per listing above which lower-bound pruning is worth its cost."""
CROWD = 200
"""Number of listings at one position above which pruning equivalent offers is worth its cost."""
_BANDS = (16, 128, 1000)
"""Band boundaries on the number of results requested. Each band is ranked with its own limit."""
_WELL_EQUIPPED_QUANTILE = 0.9


def find_affordable_nearby(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to listings of its anchor's room type within its radius and price cap."""
    keyed_requests = _with_query_key(requests, listings, _SEARCH_COLUMNS)
    queries = materialize(
        keyed_requests.select("question", *_SEARCH_COLUMNS).distinct()
    )
    offers = repartition_if_small(
        listings.select("id", "room_type", "price", *POSITION), "id"
    )
    matches = _join_nearby_offers(queries, offers).select("question", "id", "distance")
    return join_results(
        keyed_requests.select("request_id", "question"), matches, ["question"]
    ).selectExpr("request_id", "id AS listing_id", "distance")


def requests_with_alternatives(
    listings: DataFrame, calendar: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the ``request_id`` of each request with an alternative, without scoring or ranking."""
    keyed_requests = _with_query_key(
        requests.filter("n >= 1"), listings, (*_SEARCH_COLUMNS, "date")
    )
    queries = keyed_requests.select(
        "question", *_SEARCH_COLUMNS, "date", block_of("date").alias("block")
    )
    group_keys = [*POSITION, "room_type", "block"]
    prices = materialize(
        _requested_offers(listings, calendar, requests, nights=1)
        .filter(F.col("price").isNotNull())
        .groupBy(*group_keys, "price")
        .agg(F.bit_or("arrivals").alias("arrivals"))
    )
    # Keep only prices that are the lowest in their group on at least one day.
    sliced = range_slice(prices, group_keys, ["price"])
    with_cheaper_mask = aggregate_preceding(
        sliced, group_keys, ["price"], F.bit_or, F.col("arrivals"), "cheaper"
    )
    cheapest = with_cheaper_mask.filter("arrivals & ~zeroifnull(cheaper) <> 0")
    is_available = mask_includes("arrivals", "date")
    matches = _join_nearby_offers(
        materialize(queries.distinct()), materialize(cheapest), ["block"], is_available
    )
    request_keys = keyed_requests.select("request_id", "question")
    return join_results(
        request_keys, matches.select("question").distinct(), ["question"]
    ).drop("question")


def alternative_listings(
    listings: DataFrame,
    calendar: DataFrame,
    requests: DataFrame,
    exclude_self: bool = False,
) -> DataFrame:
    """Return each request's top ``n`` ``find_affordable_nearby`` matches available on its date."""
    load_offers = partial(_requested_offers, listings, calendar, requests, nights=1)
    return best_offers(listings, load_offers, requests, exclude_self)


def multi_night_alternatives(
    listings: DataFrame, calendar: DataFrame, requests: DataFrame, nights: int = 3
) -> DataFrame:
    """Like ``alternative_listings``, for listings that allow and are available for the full stay."""
    eligible_listings = listings.filter(
        F.coalesce(F.col("minimum_nights") <= nights, F.lit(True))
    )
    load_offers = partial(
        _requested_offers, eligible_listings, calendar, requests, nights
    )
    return (
        best_offers(listings, load_offers, requests)
        .withColumn("stay_price", F.col("price") * nights)
        .drop("listing_name", "price")
    )


def bookable_offers(
    listings: DataFrame, calendar: DataFrame, nights: int = 1
) -> DataFrame:
    """Return one offer per listing and date block, with a bitmask of valid check-in dates."""
    arrivals = arrival_masks(calendar, nights).withColumnRenamed("listing_id", "id")
    details = listings.select(
        "id", "name", "room_type", "price", "amenities", *POSITION
    )
    return (
        repartition_if_small(details, "id")
        .withColumn(
            "amenities", F.sort_array(normalized_name_hashes(F.col("amenities")))
        )
        .withColumn("signature", signature(F.col("amenities")))
        .join(materialize(arrivals), "id")
    )


def best_offers(
    listings: DataFrame,
    load_offers: Callable[[], DataFrame],
    requests: DataFrame,
    exclude_self: bool = False,
) -> DataFrame:
    """Return the top ``bookable_offers`` per request. Anchors may be any of the ``listings``.

    Offers are ranked by the number of amenities shared with the anchor, then by name, distance and
    price, all descending. The anchor itself is a candidate unless ``exclude_self`` is set.
    """
    (keyed_requests, queries, band_stats), offers = run_concurrently(
        listings.sparkSession,
        partial(_build_queries, requests, listings, exclude_self),
        load_offers,
    )
    band_ids, query_counts, max_results, min_lats, max_lats = zip(*band_stats)
    band_limits = dict(zip(band_ids, max_results))
    # With few requests, these literal bounds filter out nearly all listings at scan time.
    offers = offers.filter(F.col("latitude").between(min(min_lats), max(max_lats)))

    offers = offers.withColumn("place", F.lit(1))
    is_eligible = mask_includes("arrivals", "date")
    if sum(query_counts) > FLOORS_PAY_ABOVE:
        max_colocated, same_cell_probability = _spatial_skew_stats(listings)
        if max_colocated > CROWD:
            offers = _prune_equivalent_offers(materialize(offers), max(max_results))
        if sum(query_counts) * same_cell_probability > FLOORS_PAY_ABOVE:
            offers = repartition_if_small(materialize(offers), "id")
            queries = _with_lower_bounds(queries, offers, is_eligible, band_limits)
            is_eligible &= _may_reach_lower_bound()
    top_offers = _rank_offers(queries, offers, is_eligible, band_limits)

    request_keys = keyed_requests.select("request_id", "anchor_id", "n", "question")
    results = join_results(request_keys, top_offers, ["question"])
    if exclude_self:
        without_anchor = results.filter(
            "id <> anchor_id AND rank - 1 <= n"
        ).withColumnRenamed("rank", "was")
        results = top_k(without_anchor, ["request_id"], ["was"], max(max_results))
    return results.filter("rank <= n").selectExpr(
        "request_id",
        "rank",
        "id AS listing_id",
        "name AS listing_name",
        _SCORE_COLUMN,
        "distance",
        "price",
    )


def _build_queries(
    requests: DataFrame, listings: DataFrame, exclude_self: bool
) -> tuple[DataFrame, DataFrame, list[tuple]]:
    """Return the keyed requests, their deduplicated queries and per-band statistics.

    Each band's statistics are (band ID, query count, max results, min latitude, max latitude).
    """
    keyed_requests = _with_query_key(
        requests.filter("n >= 1 AND date IS NOT NULL"), listings, _QUERY_COLUMNS
    )
    # The anchor may appear in its own results, so fetch one extra when it will be excluded.
    max_results = F.max("n").cast("bigint") + int(exclude_self)
    queries = materialize(
        keyed_requests.groupBy("question", *_QUERY_COLUMNS)
        .agg(
            max_results.alias("most"),
            sum((max_results > bound).cast("int") for bound in _BANDS).alias("band"),
        )
        .withColumns(
            {"wanted_signature": signature(F.col("wanted")), "block": block_of("date")}
        )
    )
    radius_deg = f"(radius_km / {KM_PER_DEGREE} + {TOLERANCE})"
    agg_exprs = (
        "count(*)",
        "max(most)",
        f"min(centre_lat - {radius_deg})",
        f"max(centre_lat + {radius_deg})",
    )
    band_stats = queries.groupBy("band").agg(*map(F.expr, agg_exprs)).collect()
    return keyed_requests, queries, band_stats or [(0, 0, 1, 0, 0)]


def _with_query_key(
    requests: DataFrame, listings: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Return searchable requests with the ``terms`` columns and their hash as ``question``."""
    anchors = listings.select(
        F.col("id").alias("listing_id"),
        F.col("latitude").alias("centre_lat"),
        F.col("longitude").alias("centre_lon"),
        *("room_type", "price", "amenities"),
    )
    derived_columns = {
        "anchor_id": F.col("listing_id"),
        "price_cap": F.expr("price * (1 + price_pct / 100)"),
        "wanted": F.sort_array(
            F.array_distinct(normalized_name_hashes(F.col("amenities")))
        ),
    }
    query_key = F.unhex(F.md5(F.to_json(F.struct(*terms)))).alias("question")
    return materialize(
        join_results(requests, anchors, ["listing_id"])
        .withColumns(derived_columns)
        .dropna(subset=list(_SEARCH_COLUMNS))
        .select("request_id", "anchor_id", "n", query_key, *terms)
    )


def _rank_offers(
    queries: DataFrame,
    offers: DataFrame,
    is_eligible: Column,
    band_limits: Mapping[int, int],
) -> DataFrame:
    """Return each query's top eligible offers, up to its requested number of results."""
    scored = _join_nearby_offers(
        queries, offers, ["block"], is_eligible & F.expr("place <= most")
    )
    scored = scored.withColumn(
        _SCORE_COLUMN, count_common(F.col("amenities"), F.col("wanted"))
    )

    def rank_band(band: int, limit: int) -> DataFrame:
        # Spark pushes these two predicates below the join, to the queries and the offers.
        candidates = scored.filter((F.col("band") == band) & (F.col("place") <= limit))
        candidates = candidates.select("question", "most", "id", *_RANKING_COLUMNS)
        return top_k(
            candidates,
            ["question"],
            [*map(F.desc_nulls_last, _RANKING_COLUMNS), "id"],
            limit,
        )

    return reduce(
        DataFrame.union, map(rank_band, band_limits, band_limits.values())
    ).filter("rank <= most")


def _spatial_skew_stats(listings: DataFrame) -> tuple[int, float]:
    """Return the maximum listings per position and the probability that two share a grid cell."""
    cell_keys = (F.floor(F.col(coordinate) * 100) for coordinate in POSITION)
    position_counts = listings.filter(is_located()).groupBy(*POSITION).count()
    cells = position_counts.groupBy(*cell_keys).agg(
        F.max("count").alias("crowd"), F.sum("count").alias("n")
    )
    agg_exprs = ("max(crowd)", "sum(pow(n, 2)) / pow(sum(n), 2)")
    return cells.selectExpr(*(f"zeroifnull({expr})" for expr in agg_exprs)).first()


def _prune_equivalent_offers(offers: DataFrame, max_results: int) -> DataFrame:
    """Keep the top ``max_results`` per day in each large group of equivalent offers.

    Equivalent offers are ordered by name and id for any query. That rank is stored in ``place``.
    """
    keyed_offers = offers.withColumn("kind", F.struct(*_EQUIVALENCE_KEY, "block"))
    hot_keys = materialize(
        keyed_offers.groupBy("kind").count().filter(F.col("count") > CROWD)
    )
    skewed_offers, other_offers = (
        lookup_join(keyed_offers, hot_keys, ["kind"], how, key_counts=hot_keys)
        for how in ("semi", "anti")
    )
    order = [F.desc_nulls_last("name"), "id"]
    top_offers = (
        top_k(
            explode_dates(skewed_offers, "arrivals"),
            ["kind", "date"],
            order,
            max_results,
        )
        .withColumn("place", F.col("rank"))
        .groupBy(*offers.drop("arrivals").columns)
        .agg(F.bit_or(bit_of("date")).alias("arrivals"))
    )
    return other_offers.drop("kind").unionByName(materialize(top_offers))


def _with_lower_bounds(
    queries: DataFrame,
    offers: DataFrame,
    is_eligible: Column,
    band_limits: Mapping[int, int],
) -> DataFrame:
    """Add ``floor`` and ``floor_name``: a lower bound on the (score, name) of a query's results.

    The bound is the last result from ranking only the top 10% of offers by amenity count, or 0 and
    null if too few of those match. Adding candidates can only raise it. In dense areas the bound
    prunes nearly all offers inside the join, before they are scored, sorted or shuffled.
    """
    # A hash in [0, 1) breaks ties, so 10% are selected even if all amenity counts are equal.
    jittered_count = F.expr(
        "zeroifnull(array_size(amenities)) + pmod(xxhash64(id), 1024) / 1024"
    )
    (threshold,) = offers.agg(
        F.percentile_approx(jittered_count, _WELL_EQUIPPED_QUANTILE)
    ).first()
    ranked_subset = _rank_offers(
        queries, offers.filter(jittered_count > threshold), is_eligible, band_limits
    )
    lower_bounds = ranked_subset.filter("rank = most").selectExpr(
        "question", f"{_SCORE_COLUMN} floor", "name floor_name"
    )
    return materialize(
        queries.join(lower_bounds, "question", "left").fillna({"floor": 0})
    )


def _may_reach_lower_bound() -> Column:
    max_score = common_count_upper_bound(
        *map(F.col, ("amenities", "signature", "wanted_signature"))
    )
    loses_tiebreak = F.expr(
        "floor_name IS NOT NULL AND (name IS NULL OR name < floor_name)"
    )
    return (max_score >= F.col("floor")) & (
        (max_score > F.col("floor")) | ~loses_tiebreak
    )


def _requested_offers(
    listings: DataFrame, calendar: DataFrame, requests: DataFrame, nights: int
) -> DataFrame:
    """Build offers for the requested date range, using literals to enable partition pruning."""
    date_range = requests.selectExpr(
        "unix_date(min(date))", f"unix_date(max(date)) + {nights - 1}"
    )
    start, end = (
        F.date_from_unix_date(F.lit(day).cast("int")) for day in date_range.first()
    )
    return bookable_offers(
        listings, calendar.filter(F.col("date").between(start, end)), nights
    )


def _join_nearby_offers(
    queries: DataFrame,
    offers: DataFrame,
    on: Sequence[str] = (),
    extra_condition: Column | None = None,
) -> DataFrame:
    is_affordable = F.col("price") <= F.col("price_cap")
    condition = (
        is_affordable if extra_condition is None else is_affordable & extra_condition
    )
    return radius_join(queries, offers, ["room_type", *on], condition, finest_km=1.0)
