"""Host portfolio and income metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lodgelens.functions.estimates import DEFAULT_STAY_MODEL, StayModel, amount_desc
from lodgelens.operators.joins import salted_join
from lodgelens.operators.ranking import running_total, top_k
from lodgelens.plans.availability.days import unavailable_rows
from lodgelens.plans.market.cities import filter_by_city
from lodgelens.plans.market.guests import bookings_per_listing
from lodgelens.workspace import materialize


def host_sizes(listings: DataFrame) -> DataFrame:
    """Compute each host's ``size`` per ``basis``. Listings with a null host id form one host.

    ``rows`` counts the listings. ``declared_sum`` sums their declared ``host_listings_count``,
    so a host with k listings that all declare k has size k * k.
    """
    sizes = listings.groupBy("host_id").agg(
        F.sum("host_listings_count").alias("declared_sum"), F.count("*").alias("rows")
    )
    return sizes.unpivot("host_id", ["declared_sum", "rows"], "basis", "size")


def avg_listings_per_host(listings: DataFrame) -> DataFrame:
    """Compute the mean host size per basis."""
    return _group_by_basis(listings).agg(F.avg("size").alias("avg_listings"))


def multi_listing_host_share(listings: DataFrame) -> DataFrame:
    """Compute the ratio of hosts with size above 1 to hosts with a non-null id, per basis."""
    counts = _group_by_basis(listings).agg(
        F.count_if(F.col("size") > 1).alias("n_multi"),
        F.count("host_id").alias("n_hosts"),
    )
    return counts.withColumn("share", F.try_divide("n_multi", "n_hosts"))


def top_hosts_by_income(
    listings: DataFrame,
    calendar: DataFrame,
    cities: list[str] | None = None,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` hosts by income in each city. Hosts are keyed by id and name."""
    incomes = _income(
        filter_by_city(listings, cities), calendar, "host_id", "host_name"
    )
    order = [
        amount_desc("income"),
        F.asc_nulls_last("host_id"),
        F.asc_nulls_last("host_name"),
    ]
    top_hosts = top_k(incomes, ["city"], order, k)
    return top_hosts.select("city", "rank", "host_id", "host_name", "income")


def host_concentration(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each city's top-decile host income share and Herfindahl-Hirschman index."""
    eligible_listings = filter_by_city(listings).filter(
        "host_id IS NOT NULL AND price > 0"
    )
    incomes = materialize(_income(eligible_listings, calendar, "host_id"))
    ranked = running_total(incomes, ["city"], [F.desc("income"), "host_id"], "position")
    host_counts = incomes.groupBy("city").count()
    return (
        salted_join(ranked, host_counts, ["city"], key_counts=host_counts)
        .groupBy("city")
        .agg(
            F.count("*").alias("n_hosts"),
            F.sum("income").alias("income"),
            F.expr(
                "sum(income) FILTER (WHERE 10 * (position - 1) < count) AS top_income"
            ),
            F.expr("sum(income * income) AS squares"),
        )
        .selectExpr(
            "city",
            "n_hosts",
            "income",
            "top_income / income AS top_tenth_share",
            "squares / income / income AS hhi",
        )
    )


def host_portfolios(
    listings: DataFrame, reviews: DataFrame, stays: StayModel = DEFAULT_STAY_MODEL
) -> DataFrame:
    """Summarize each host's listings, bookings and income, and flag declared count mismatches."""
    count = F.count("*")
    declared_min = F.min("host_listings_count")
    declared_max = F.max("host_listings_count")
    return (
        listings.filter(F.col("host_id").isNotNull())
        .join(bookings_per_listing(reviews), "id", "left")
        .groupBy("host_id")
        .agg(
            count.alias("n_listings"),
            F.count_distinct("city").alias("n_cities"),
            declared_min.alias("declared_min"),
            declared_max.alias("declared_max"),
            F.coalesce(
                (declared_min != count) | (declared_max != count), F.lit(False)
            ).alias("mismatch"),
            F.zeroifnull(F.sum("bookings")).alias("bookings"),
            F.sum(stays.spend_per_year()).alias("income_per_year"),
        )
    )


def _group_by_basis(listings: DataFrame) -> GroupedData:
    """Group host sizes by basis. Placeholder rows preserve both groups when the input is empty."""
    placeholders = listings.sparkSession.sql(
        "VALUES ('declared_sum'), ('rows') AS bases(basis)"
    )
    return (
        host_sizes(listings)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("basis")
    )


def _income(listings: DataFrame, calendar: DataFrame, *host_columns: str) -> DataFrame:
    """Estimate income per city and host, counting each unavailable calendar row as a paid night."""
    return (
        listings.join(unavailable_rows(calendar), "id")
        .groupBy("city", *host_columns)
        .agg(F.expr("sum(unavailable_rows * price) AS income"))
    )
