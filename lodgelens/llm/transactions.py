"""Group the WARC records that belong to the same fetch, even across archive files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.storage import store, stored_result
from lodgelens.operators.joins import salted_join

CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture, with ``response``, ``request`` and ``metadata`` record structs.

    ``records`` requires ``record_id``, ``type`` and ``concurrent_to``. It is scanned several times,
    so materialize it first. Revisit and resource records also go in ``response``. A missing
    companion record is null. If there are several, the one with the minimum ID is used;
    ``n_requests`` and ``n_metadata`` count them, and ``link_companion_records`` lists them all.
    Records are deduplicated by ID, and those with a null ID are dropped.
    """
    nested = records.filter(F.col("record_id").isNotNull()).select(
        "record_id", F.struct("*").alias("record")
    )

    def filter_by_type(*types: str) -> DataFrame:
        return nested.filter(F.col("record.type").isin(*types))

    def first_record(kind: str) -> Column:
        return F.min_by(
            "record", F.when(F.col("type") == kind, F.col("record_id"))
        ).alias(kind)

    companions_by_capture = (
        filter_by_type(*COMPANION_TYPES)
        .join(
            link_companion_records(records).filter(F.col("capture_id").isNotNull()),
            "record_id",
        )
        .dropDuplicates(["record_id"])
        .groupBy(F.col("capture_id").alias("record_id"))
        .agg(
            *map(first_record, COMPANION_TYPES),
            F.count_if(F.col("type") == "request").alias("n_requests"),
            F.count_if(F.col("type") == "metadata").alias("n_metadata"),
        )
    )
    return (
        filter_by_type(*CAPTURE_TYPES)
        .join(companions_by_capture, "record_id", "left")
        .dropDuplicates(["record_id"])
        .withColumnsRenamed({"record_id": "capture_id", "record": "response"})
        .fillna(0, ["n_requests", "n_metadata"])
    )


@stored_result
def link_companion_records(records: DataFrame) -> DataFrame:
    """Return the ``record_id``, ``type`` and ``capture_id`` of each request and metadata record.

    Crawlers differ in which record references the other, so links are treated as undirected. A
    record with no direct link to a capture inherits the capture of a linked companion. If several
    captures match, the minimum ID is used. Orphan records get a null ``capture_id``.
    """
    references = records.select("record_id", F.explode("concurrent_to").alias("other"))
    links = references.union(references.select("other", "record_id"))
    degrees = store(links.groupBy("other").count().filter("count > 2"))

    def propagate_ids(resolved: DataFrame) -> DataFrame:
        capture_ids = resolved.select(F.col("record_id").alias("other"), "capture_id")
        return (
            salted_join(links, capture_ids, ["other"], key_counts=degrees)
            .groupBy("record_id")
            .agg(F.min("capture_id").alias("capture_id"))
        )

    def select_ids(*types: str) -> DataFrame:
        filtered = records.filter(
            F.col("type").isin(*types) & F.col("record_id").isNotNull()
        )
        return filtered.groupBy("record_id").agg(F.min("type").alias("type"))

    captures = select_ids(*CAPTURE_TYPES).withColumn("capture_id", F.col("record_id"))
    direct = store(
        select_ids(*COMPANION_TYPES).join(propagate_ids(captures), "record_id", "left")
    )
    has_capture = F.col("capture_id").isNotNull()
    unmatched = direct.filter(~has_capture).drop("capture_id")
    return direct.filter(has_capture).union(
        unmatched.join(propagate_ids(direct.filter(has_capture)), "record_id", "left")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add the referenced capture as an ``original`` struct to the output of ``assemble_captures``.

    The struct is null unless the row is a revisit whose original is in ``captures``. The input is
    scanned several times, so materialize it first.
    """
    originals = captures.select(
        F.col("capture_id").alias("sought"), F.struct("*").alias("original")
    )
    is_revisit = F.col("response.type") == "revisit"
    keyed = captures.withColumn("sought", F.col("response.refers_to"))
    resolved = salted_join(
        keyed.filter(is_revisit), originals, ["sought"], "left"
    ).drop("sought")
    return resolved.unionByName(captures.filter(~is_revisit), allowMissingColumns=True)
