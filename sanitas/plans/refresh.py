"""Keeps the lenient tables up to date with the change feed without building them anew.

Beside the tables lie the records they were made of and the counts of the values that gate
edit rules. The packed citations of the records are left out there, as the citations table
has all their parts. Changed records touch

* their own cleaned row, inspection and citations;
* where a name became frequent or rare enough to open or close a gate, all records with it;
* the licenses and addresses that these rows have now or had before, of which the first row
  is picked again;
* the inspections of licenses that appeared or vanished.

Only these are computed, and only the key ranges they lie in are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanitas.operators.edits import gates_changed, value_counts
from sanitas.operators.filters import all_present
from sanitas.operators.ordered import rows_before
from sanitas.plans import lenient, repair, staging, updates
from sanitas.session import cut_lineage
from sanitas.sources.ranged import RangedTables
from sanitas.sources.tables import ADDRESS_KEY, INSPECTION_COLUMNS, LICENSEE_COLUMNS

#: The column whose value counts gate the name edits.
GATE = "dba_name"
#: The stored tables. ``staged`` has the cleaned and repaired licensee columns of each record.
KEYS = updates.STORED_KEYS | {
    "staged": "inspection_id", "names": f"xxhash64({GATE})",
    "inspections": "inspection_id", "citations": "inspection_id", "violations": "violation_id",
    "licensees": "license_no", "locations": f"xxhash64({', '.join(ADDRESS_KEY)})"}


def stored_tables(spark: SparkSession, root: str, **options) -> RangedTables:
    """The tables under ``root``."""
    return RangedTables(spark, root, KEYS, **options)


def published(store: RangedTables) -> lenient.Repaired:
    """The five lenient tables as they are now. The positions of citations are counted when
    they are read, as one new citation moves all after it."""
    citations = store.read("citations")
    entries = citations.select("inspection_id", "n_entries").distinct()
    before = rows_before(entries, ["inspection_id"], weight="n_entries", name="_before").select("inspection_id", "_before")
    indexed = citations.join(before, "inspection_id").select(
        (F.col("_before") + F.col("position")).alias("index"), "inspection_id", "violation_id", "violation_comments")
    return lenient.Repaired(
        inspections=store.read("inspections"), citations=indexed, locations=store.read("locations"),
        # A complete address always has a location: that of this row or an earlier one.
        licensees=store.read("licensees").where(all_present(ADDRESS_KEY)),
        violations=store.read("violations").drop("n"))


def _citations(entries: DataFrame) -> DataFrame:
    """The distinct citations of each inspection with their position among its entries, and
    the title of each entry."""
    own = Window.partitionBy("inspection_id")
    order = own.orderBy(*[F.asc_nulls_last(c) for c in ("entry_no", "violation_id", "violation_comments")])
    placed = entries.select("*", (F.rank().over(order) - 1).cast("long").alias("position"), F.count(F.lit(1)).over(own).alias("n_entries"))
    return placed.groupBy("inspection_id", "violation_id", "violation_comments").agg(
        F.min("position").alias("position"), F.max("n_entries").alias("n_entries"),
        F.collect_list(F.struct("violation_title")).alias("titles"))  # a struct, to keep missing ones


def _titles(entries: DataFrame) -> DataFrame:
    return entries.groupBy("violation_id", "violation_title").agg(F.count(F.lit(1)).alias("n"))


def _entries(records: DataFrame) -> DataFrame:
    return staging.unnest_violations(records.select("inspection_id", "violations")).entries


def _inspections(records: DataFrame, licensees: DataFrame) -> DataFrame:
    cleaned = staging.clean_inspections(records.select(*INSPECTION_COLUMNS)).distinct()
    return cleaned.join(licensees.select("license_no"), "license_no", "left_semi").select(cleaned.columns)


def _counted(old: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Counts n of ``old`` with those of ``added`` more and those of ``removed`` less."""
    values = [c for c in old.columns if c != "n"]
    total = old.unionByName(added).unionByName(removed.withColumn("n", -F.col("n"))).groupBy(*values).agg(F.sum("n").alias("n"))
    return total.where("n > 0")


def build(store: RangedTables, records: DataFrame, events: DataFrame, rules: DataFrame, points: DataFrame) -> None:
    """Store the tables of ``records``, before any of ``events``."""
    staged = cut_lineage(repair.repair_locations(staging.clean_licensees(records, rules), points))
    licensees, titles = cut_lineage(lenient.prepare_licensees(staged)), cut_lineage(_titles(_entries(records)))
    # One shuffle brings the citations of an inspection together and into their range.
    citations = _citations(_entries(records.select("inspection_id", "violations").repartitionByRange("inspection_id")))
    first = updates.first_tables(records, events)
    store.create(first | {
        "records": first["records"].drop("violations"), "staged": staged, "names": value_counts(records, GATE), "inspections": _inspections(records, licensees),
        "citations": citations, "violations": titles, "licensees": licensees,
        "locations": lenient.lenient_locations(staged)}, placed=("citations",))


def apply(store: RangedTables, events: DataFrame, rules: DataFrame, points: DataFrame) -> DataFrame:
    """Bring the stored tables up to date with ``events``; returns what changed in each of
    the five lenient tables. Events that were applied before change nothing."""
    # Positions don't matter for the count.
    spark, before = store.spark, lenient.row_counts(vars(published(store)) | {"citations": store.read("citations").where("inspection_id IS NOT NULL")})
    newer = updates.news(store, events)
    if newer.isEmpty():
        return _report(spark, before, {})
    ids = cut_lineage(store.keys_of("records", newer))
    new, old = newer.where("change_type = 'upsert'"), cut_lineage(store.rows("records", ids))

    # Names whose count passed a gate are edited in another way on all records.
    names = store.read("names")
    counts = cut_lineage(_counted(names, value_counts(new, GATE), value_counts(old, GATE)))
    turned = gates_changed(rules, GATE, names, counts)
    others = store.without("records", ids)
    turned = store.keys_of("records", others.join(turned, others[GATE].eqNullSafe(turned[GATE]), "left_semi"))
    affected = cut_lineage(new.select(old.columns).unionByName(store.rows("records", turned)))
    rows = cut_lineage(ids.union(store.keys_of("records", affected)).distinct())
    staged = cut_lineage(repair.repair_locations(staging.clean_licensees(affected, rules, gate_counts={GATE: counts}), points))

    # Licenses and addresses that these rows have or had are looked at again as a whole.
    past = cut_lineage(store.rows("staged", rows))
    touched = {"staged": (staged, rows), "names": (counts, store.keys_of("names", names.unionByName(counts).groupBy(GATE, "n").count().where("count = 1")))}
    all_staged = store.without("staged", rows).unionByName(staged)
    for name, pick in (("licensees", lenient.prepare_licensees), ("locations", lenient.lenient_locations)):
        key = F.expr(store.keys[name])
        upper = lambda df: df.withColumns({c: F.upper(c) for c in ("address", "city", "state")})
        keys = cut_lineage(store.keys_of(name, upper(past.unionByName(staged).select(LICENSEE_COLUMNS))))
        theirs = upper(all_staged).withColumn("_key", key).join(keys.withColumnRenamed("key", "_key"), "_key", "left_semi").drop("_key")
        touched[name] = cut_lineage(pick(theirs)), keys

    # Inspections follow their license when it appears or vanishes.
    licensees, keys = touched["licensees"]
    had = store.rows("licensees", keys).select("license_no")
    moved = cut_lineage(had.union(licensees.select("license_no")).groupBy("license_no").count().where("count = 1").select("license_no"))
    followers = store.keys_of("records", all_staged.join(moved, "license_no", "left_semi"))
    again = cut_lineage(ids.union(followers).distinct())
    known = store.without("licensees", keys).select("license_no").union(licensees.select("license_no"))
    records = store.without("records", ids).unionByName(new.select(old.columns))
    records = records.join(again, records["inspection_id"] == again["key"], "left_semi")
    touched["inspections"] = cut_lineage(_inspections(records, known)), again

    entries = cut_lineage(_entries(new))
    touched["citations"] = cut_lineage(_citations(entries)), ids
    cited = store.rows("citations", ids).select("violation_id", F.inline("titles"))
    titles = cut_lineage(_counted(store.read("violations"), _titles(entries), _titles(cited)))
    touched["violations"] = titles, store.keys_of("violations", store.read("violations").unionByName(titles))

    five = [f for f in before if f in touched]
    changed = {name: (store.rows(name, touched[name][1]), touched[name][0]) for name in five}
    report = cut_lineage(_report(spark, before, changed))
    mark = updates.high_water_mark(newer).first()
    names_changed = touched["names"]
    touched["names"] = cut_lineage(counts.withColumn("key", F.expr(store.keys["names"])).join(names_changed[1], "key", "left_semi").drop("key")), names_changed[1]
    store.replace(updates.record_changes(store, newer) | touched, {"max_published_at": mark["max_published_at"], "max_update_id": mark["max_update_id"]})
    return report


def _report(spark: SparkSession, before: dict[str, int], changed: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rows before and after, removed and added. ``changed`` has the rows that were replaced,
    and those that replace them."""
    def compared(name: str) -> DataFrame:
        rows = [df.where(all_present(ADDRESS_KEY)) if name == "licensees" else df.drop("n", "position", "n_entries", "titles") for df in changed[name]]
        return lenient.row_changes(name, *rows)

    total = spark.createDataFrame([(k, n) for k, n in before.items()], "table_name string, n_before bigint")
    if not changed:
        return total.select("*", *[F.lit(0).cast("bigint").alias(c) for c in ("n_removed", "n_added")], F.col("n_before").alias("n_after"))
    parts = reduce(DataFrame.unionByName, map(compared, changed)).drop("n_before", "n_after")
    return total.join(parts, "table_name").withColumn("n_after", F.col("n_before") - F.col("n_removed") + F.col("n_added"))
