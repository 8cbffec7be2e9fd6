"""The warehouse loads: three SCD2 dimensions, parsed web logs, two sales facts.

``Warehouse`` runs each load as an audited job against a ``TableStore``:
stage the source, build the next table version in a fresh folder, check it,
publish it atomically, and record job, step and exception rows.  A failed
load publishes nothing, so readers keep the previous version.

The same building blocks are exposed as lazy DataFrames (``first_load_dims``,
``sales_facts``) for reports that only need the rows.
"""

from __future__ import annotations

import datetime as dt
import getpass
import time
import uuid
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.functions.clock import ntz_literal

from starloom.operators.catalog import flatten_catalog
from starloom.operators.lookup import lookup_version
from starloom.operators.orders import B2B, B2C, CHANNELS, Channel, order_lines, price_lines
from starloom.operators.scd2 import (
    DIM_COMPANIES,
    DIM_COMPANY_PRODUCTS,
    DIM_CUSTOMERS,
    DimensionSpec,
    LoadRun,
    first_load,
    placeholder_members,
    scd2_merge,
)
from starloom.operators.validity import history_faults
from starloom.operators.weblogs import PARSED_COLUMNS, parse_lines, quarantined
from starloom.plans.audit import (
    COMPLETED,
    FAILED,
    SKIPPED,
    AuditLog,
    LoadFailed,
    StepRunner,
)
from starloom.session import new_run_dir, stored, temporary_tables
from starloom.sources.records import RecordFolder
from starloom.sources.store import Candidate, Change, TableStore, TableVersion, partition
from starloom.sources.tables import Sources

DEFAULT_RUN = LoadRun(dt.datetime(2023, 1, 15, 0, 0, 0), "etl")


def current_run() -> LoadRun:
    """A load that runs now, for the current user."""
    return LoadRun(dt.datetime.now().replace(microsecond=0), getpass.getuser())


FACT_COLUMNS = {
    "b2b": ("row_key", "order_id", "order_item_id", "company_id", "datetime_of_order",
            "total_order_value", "supplier_id", "product_id", "price", "quantity",
            "total_item_value"),
    "b2c": ("row_key", "order_id", "order_item_id", "customer_id", "datetime_of_order",
            "total_order_value", "company_id", "product_id", "price", "quantity",
            "total_item_value"),
}
ERASED = "erased_customers"  # codes, keys and validity of erased customers' versions


def order_month(column: str) -> Column:
    """The month of a time as a number such as 202103; facts are stored by it."""
    return (F.year(column) * 100 + F.month(column)).alias("order_month")


def staging_table(table: str) -> str:
    """Where the rows last loaded into ``table`` are kept."""
    return f"stg_{table}"


FACT_TABLES = {"b2b": "fact_b2b_sales", "b2c": "fact_b2c_sales"}
BUYER_DIMENSION = {
    "b2b": (DIM_COMPANIES, ("company_id",), ("cuit_number",)),
    "b2c": (DIM_CUSTOMERS, ("customer_id",), ("document_id",)),
}


# -- source snapshots ----------------------------------------------------------
def company_snapshot(src: Sources) -> DataFrame:
    return src.companies.select(*DIM_COMPANIES.business_columns)


def customer_snapshot(src: Sources) -> DataFrame:
    return src.customers.select(*DIM_CUSTOMERS.business_columns)


def catalogue_snapshot(src: Sources) -> DataFrame:
    return flatten_catalog(src.company_products, src.products, src.categories)


def snapshot_for(src: Sources, spec: DimensionSpec) -> DataFrame:
    return {
        DIM_COMPANIES.name: company_snapshot,
        DIM_CUSTOMERS.name: customer_snapshot,
        DIM_COMPANY_PRODUCTS.name: catalogue_snapshot,
    }[spec.name](src)


# -- facts -----------------------------------------------------------------------
def candidates_for_lines(
    orders: DataFrame, items: DataFrame, channel: Channel, buyer_dim: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """``match_versions`` over every order line with a header."""
    return match_versions(order_lines(orders, price_lines(items), channel), channel, buyer_dim, product_dim)


def match_versions(
    lines: DataFrame, channel: Channel, buyer_dim: DataFrame, product_dim: DataFrame,
    undated: dt.datetime | None = None,
) -> DataFrame:
    """Order lines with their dimension keys and a ``resolved`` flag.

    Buyer and product columns are replaced by the row_key of the version valid
    at order time (NULL when none is); ``row_key`` is the order_item_id.  Lines
    without an order time take the versions valid at ``undated``, if given.
    """
    _, fact_keys, dim_keys = BUYER_DIMENSION[channel.name]
    valid_at = F.col("datetime_of_order")
    if undated:
        valid_at = F.coalesce(valid_at, ntz_literal(undated))
    lines = lines.withColumn("__valid_at", valid_at)
    with_buyer = lookup_version(lines, buyer_dim, fact_keys, dim_keys, "__valid_at", "__buyer_key")
    with_product = lookup_version(
        with_buyer, product_dim, (channel.seller_col, "product_id"), ("company_cuit", "product_id"),
        "__valid_at", "__product_key",
    )
    resolved = F.col("__buyer_key").isNotNull() & F.col("__product_key").isNotNull()
    return _fact_projection(with_product, channel, resolved)


def fact_candidates(
    src: Sources, channel: Channel, buyer_dim: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """``candidates_for_lines`` over a channel's whole extract."""
    return candidates_for_lines(
        src.table(channel.orders_table), src.table(channel.items_table), channel, buyer_dim, product_dim
    )


def _fact_projection(df: DataFrame, channel: Channel, resolved) -> DataFrame:
    if channel is B2B:
        cols = [
            F.col("order_item_id").alias("row_key"), "order_id", "order_item_id",
            F.col("__buyer_key").alias("company_id"), "datetime_of_order", "total_order_value",
            "supplier_id", F.col("__product_key").alias("product_id"), "price", "quantity",
            "total_item_value",
        ]
    else:
        # B2C: customer_id holds the customer version key, company_id stays the seller's cuit.
        cols = [
            F.col("order_item_id").alias("row_key"), "order_id", "order_item_id",
            F.col("__buyer_key").alias("customer_id"), "datetime_of_order", "total_order_value",
            "company_id", F.col("__product_key").alias("product_id"), "price", "quantity",
            "total_item_value",
        ]
    return df.select(*cols, resolved.alias("resolved"))


def first_load_dims(
    src: Sources, run: LoadRun = DEFAULT_RUN, numbered: tuple[str, ...] | None = None
) -> dict[str, DataFrame]:
    """The three dimensions as a first load of the given snapshots would build them.

    Only the dimensions named in ``numbered`` (default: all) get the dense
    row_key numbering of a real load; the others get unique keys for free,
    which is enough for a reader that only asks whether a version matches.
    """
    specs = (DIM_COMPANIES, DIM_CUSTOMERS, DIM_COMPANY_PRODUCTS)
    numbered = tuple(s.name for s in specs) if numbered is None else numbered
    dims = {}
    for spec in specs:
        snapshot = snapshot_for(src, spec)
        if spec.name in numbered:
            dims[spec.name] = first_load(snapshot, spec, run)
        else:
            dims[spec.name] = first_load(snapshot, spec, run, dense_keys=False)
    return dims


def sales_facts(
    src: Sources, channel: Channel, dims: dict[str, DataFrame] | None = None,
    run: LoadRun = DEFAULT_RUN,
) -> DataFrame:
    """Resolvable fact rows of one channel (lazy; nothing is written)."""
    dims = dims or first_load_dims(src, run)
    buyer = dims[BUYER_DIMENSION[channel.name][0].name]
    cands = fact_candidates(src, channel, buyer, dims[DIM_COMPANY_PRODUCTS.name])
    return cands.where("resolved").drop("resolved")


# -- audited loads -------------------------------------------------------------------
@dataclass
class LoadOutcome:
    job_name: str
    status: str
    rows_written: int | None = None
    error: str | None = None
    job_id: int | None = None


def _observed(obs: Observation, name: str) -> int:
    value = obs.get.get(name)
    return int(value) if value is not None else 0


class Warehouse:
    """A warehouse folder: published tables plus audit logs."""

    def __init__(
        self, spark: SparkSession, root: str, run: LoadRun | None = None, keep_failed_candidates: bool = False
    ):
        """``run`` stamps what the loads write; without it, the current time and user do."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = run or current_run()
        self.keep_failed_candidates = keep_failed_candidates
        self.store = TableStore(spark, f"{self.root}/tables")
        self.audit = AuditLog(spark, f"{self.root}/audit")
        self.last_fact_candidate: Candidate | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, run: LoadRun = DEFAULT_RUN, keep_failed_candidates: bool = False) -> "Warehouse":
        return cls(spark, new_run_dir(spark, "warehouse"), run, keep_failed_candidates)

    def _job(self, job_name: str, body) -> LoadOutcome:
        job = self.audit.start_job(job_name, self.run.run_date)
        steps = StepRunner(self.audit, job)
        try:
            with temporary_tables(self.spark):
                outcome = body(steps)
        except Exception as exc:  # the audit records it; the caller decides to raise
            if not steps.failed:
                self.audit.log_exception(job, None, exc)
            self.audit.finish_job(job, FAILED)
            return LoadOutcome(job_name, "Failed", None, str(exc), job.job_id)
        self.audit.finish_job(job, COMPLETED)
        return replace(outcome, job_id=job.job_id)

    def skip(self, job_name: str) -> LoadOutcome:
        job = self.audit.start_job(job_name, self.run.run_date)
        self.audit.finish_job(job, SKIPPED)
        return LoadOutcome(job_name, "Skipped")

    def _stage(self, table: str, extract: DataFrame) -> tuple[DataFrame, int]:
        """Keep what is loaded into ``table`` as a staging table; the load and its audit read the same rows from it."""
        name = staging_table(table)
        candidate = self.store.write_candidate(name, extract)
        self.store.publish(name, candidate)
        return self.store.read_candidate(candidate), candidate.row_count

    # dimensions
    def load_dimension(self, job_name: str, spec: DimensionSpec, snapshot: DataFrame) -> LoadOutcome:
        """Merge a full snapshot into a dimension.

        Active versions and those that this load expires are written; versions
        that earlier loads expired stay in their files.
        """
        def body(steps: StepRunner) -> LoadOutcome:
            steps.run(1, "clear staging", lambda: (None, 0))
            rows = snapshot.select(*spec.business_columns)
            if spec is DIM_CUSTOMERS:
                rows = self._without_erased(rows)
            staged = steps.run(2, "fill staging", lambda: self._stage(spec.name, rows))
            counts = {}

            def merge(current: TableVersion | None) -> Change:
                if current is None:
                    candidate = self.store.write_candidate(spec.name, first_load(staged, spec, self.run), "is_active")
                    counts.update(expired=0, inserted=candidate.row_count)
                else:
                    merged = scd2_merge(self.store.read(spec.name, current), staged, spec, self.run)
                    candidate = self.store.write_candidate(spec.name, merged.written, "is_active")
                    counts.update(expired=merged.expired_rows, inserted=merged.inserted_rows)
                return Change(candidate, [partition("is_active", 1)])

            def expire():
                current = self.store.current(spec.name)
                change = merge(current)
                return (current, change), counts["expired"]

            current, change = steps.run(3, "expire changed versions", expire)

            def insert():
                self.store.update(spec.name, current, change, merge)
                return None, counts["inserted"]

            steps.run(4, "insert new versions", insert)
            return LoadOutcome(job_name, "Completed", counts["inserted"])

        return self._job(job_name, body)

    # web logs
    def load_weblogs(self, raw: DataFrame) -> LoadOutcome:
        job_name = "load_weblogs"

        def body(steps: StepRunner) -> LoadOutcome:
            steps.run(1, "clear staging", lambda: (None, 0))
            staged = steps.run(2, "fill staging", lambda: self._stage("dwh_weblogs", raw.select("logs")))
            previous = self.store.current_rows("dwh_weblogs")
            steps.run(3, "clear target", lambda: (None, previous))

            def fill_target():
                # One pass writes valid rows and quarantined lines side by side.
                parsed = parse_lines(staged).select(
                    *PARSED_COLUMNS, "reason",
                    F.when(F.col("valid"), F.lit("parsed")).otherwise(F.lit("quarantine")).alias("part"),
                )
                candidate = self.store.write_candidate("dwh_weblogs", parsed, "part")
                valid = self.store.publish("dwh_weblogs", candidate, ["part=parsed"]).row_count
                self.store.publish("weblog_quarantine", candidate, ["part=quarantine"])
                return valid, valid

            valid = steps.run(4, "fill target", fill_target, undoes=3)
            return LoadOutcome(job_name, "Completed", valid)

        return self._job(job_name, body)

    def quarantine_weblogs(self, raw: DataFrame) -> LoadOutcome:
        """Publish the lines that cannot be parsed, and log how many there are."""
        job_name = "quarantine_invalid_weblogs"

        def body(steps: StepRunner) -> LoadOutcome:
            def write():
                candidate = self.store.write_candidate("weblog_quarantine", quarantined(raw))
                rows = self.store.publish("weblog_quarantine", candidate).row_count
                return rows, rows

            return LoadOutcome(job_name, "Completed", steps.run(1, "quarantine invalid lines", write))

        return self._job(job_name, body)

    # facts
    def load_fact(
        self, src: Sources, channel: Channel, date_undated: bool = False, leave_out_unresolved: bool = False
    ) -> LoadOutcome:
        """Publish a channel's facts.

        With ``date_undated``, lines without an order time take the dimension
        versions valid at the time of the load; otherwise they are unresolved.
        Unresolved lines make the load fail, or are left out if told so.
        """
        job_name = f"load_{FACT_TABLES[channel.name]}"
        table = FACT_TABLES[channel.name]

        def body(steps: StepRunner) -> LoadOutcome:
            steps.run(1, "clear staging", lambda: (None, 0))
            buyer = self.buyers(channel)
            product = self.store.read(DIM_COMPANY_PRODUCTS.name)
            orders, items = self.known_orders(src, channel), src.table(channel.items_table)
            staged = steps.run(
                2, "fill staging", lambda: self._stage(table, order_lines(orders, price_lines(items), channel))
            )
            previous = self.store.current_rows(table)
            steps.run(3, "clear target", lambda: (None, previous))
            obs = Observation(f"fact_{channel.name}")
            observed = match_versions(
                staged, channel, buyer, product, self.run.run_ts if date_undated else None
            ).observe(
                obs, F.count(F.lit(1)).alias("lines"),
                F.sum(F.when(F.col("resolved"), 0).otherwise(1)).alias("unresolved"),
            )

            def fill_target():
                rows = observed.where("resolved").drop("resolved")
                candidate = self.last_fact_candidate = self._write_facts(table, rows)
                lines, unresolved = _observed(obs, "lines"), _observed(obs, "unresolved")
                if unresolved and not leave_out_unresolved:
                    if not self.keep_failed_candidates:
                        self.store.discard(candidate)
                    raise LoadFailed(
                        "UNRESOLVED_DIMENSION_VERSION",
                        f"{unresolved} of {lines} order lines have no buyer or product version "
                        f"valid at their order time (or no order time); nothing was published",
                    )
                self.store.publish(table, candidate)
                return candidate.row_count, candidate.row_count

            lines = steps.run(4, "fill target", fill_target, undoes=3)
            return LoadOutcome(job_name, "Completed", lines)

        return self._job(job_name, body)

    def _write_facts(self, table: str, facts: DataFrame) -> Candidate:
        """Write facts by month of order; a month with many rows gets several files."""
        by_month = facts.withColumn("order_month", order_month("datetime_of_order")).hint("rebalance", "order_month")
        return self.store.write_candidate(table, by_month, "order_month")

    def restate_month(self, channel: Channel, month: int, facts: DataFrame) -> LoadOutcome:
        """Replace the published facts of one month (as 202103) by those rows of ``facts`` that belong to it.

        Files of other months are neither read nor written.
        """
        table, part = FACT_TABLES[channel.name], partition("order_month", month)

        def body(steps: StepRunner) -> LoadOutcome:
            def write(current: TableVersion | None) -> Change:
                return Change(self._write_facts(table, facts.where(order_month("datetime_of_order") == month)), [part])

            def fill():
                current = self.store.current(table)
                change = write(current)
                return (current, change), change.candidate.row_count

            current, change = steps.run(1, "write the month", fill)

            def replace():
                removed = current.rows.get(part, 0) if current else 0
                self.store.update(table, current, change, write)
                return None, removed

            steps.run(2, "remove its previous rows", replace)
            return LoadOutcome(f"restate_{table}", "Completed", change.candidate.row_count)

        return self._job(f"restate_{table}", body)

    def infer_members(self, src: Sources) -> dict[str, int]:
        """Give every buyer and listing that order lines name, but no dimension knows, a placeholder member.

        Returns each dimension's highest row_key before; placeholders have higher ones.
        """
        highest = {}

        def body(steps: StepRunner) -> LoadOutcome:
            listings = []
            named = [(DIM_COMPANY_PRODUCTS, self.store.read(DIM_COMPANY_PRODUCTS.name), listings)]
            for channel in CHANNELS:
                orders = self.known_orders(src, channel).select("order_id", F.col(channel.buyer_col).alias("buyer"))
                sold, spec = src.table(channel.items_table).join(orders, "order_id"), BUYER_DIMENSION[channel.name][0]
                named.append((spec, self.buyers(channel), [sold.select(F.col("buyer").alias(spec.keys[0]))]))
                listings.append(sold.select(F.col(channel.seller_col).alias("company_cuit"), "product_id"))
            inferred = 0
            for index, (spec, known, keys) in enumerate(named, start=1):
                def infer(current: TableVersion | None, spec=spec, known=known, keys=keys) -> Change:
                    highest[spec.name] = self.store.read(spec.name, current).agg(F.max("row_key")).first()[0] or 0
                    new = placeholder_members(known, reduce(DataFrame.unionByName, keys), spec, self.run, highest[spec.name])
                    return Change(self.store.write_candidate(spec.name, new, "is_active"))

                def add(spec=spec, infer=infer):
                    current = self.store.current(spec.name)
                    change = infer(current)
                    self.store.update(spec.name, current, change, infer)
                    return change.candidate.row_count, change.candidate.row_count

                inferred += steps.run(index, f"infer members of {spec.name}", add)
            return LoadOutcome("infer_members", "Completed", inferred)

        outcome = self._job("infer_members", body)
        if outcome.status != "Completed":
            raise RuntimeError(outcome.error)
        return highest

    # retention
    def drop_superseded(self, table: str) -> int:
        """Remove all versions of ``table`` and of its staging table but the current ones.

        Only versions that this warehouse object wrote are removed.
        """
        return self.store.drop_superseded(table) + self.store.drop_superseded(staging_table(table))

    def erase_customers(self, keep: DataFrame) -> LoadOutcome:
        """Blank the personal data of all customers whose ``document_id`` is not in ``keep``.

        All their versions keep their row_key and validity.  A one-way code of the
        customer's id stays beside them, so that their sales can be loaded again and
        the source's rows don't bring them back.  Older versions of the dimension and
        the staging tables that name these customers are replaced and removed, as
        far as this warehouse object wrote them.
        """
        spec, keep = DIM_CUSTOMERS, keep.select("document_id").distinct()

        def body(steps: StepRunner) -> LoadOutcome:
            def erase():
                dimension = self.store.read(spec.name)
                known = dimension.join(keep.withColumn("__kept", F.lit(True)), "document_id", "left")
                gone = stored(
                    known.where("__kept IS NULL AND document_id IS NOT NULL").select(
                        self._code("document_id").alias("document_id"), "row_key", "start_date", "end_date"
                    ), "erased-versions",
                )

                def remember(current: TableVersion | None) -> Change:
                    return Change(self.store.write_candidate(ERASED, gone))

                current = self.store.current(ERASED)
                self.store.update(ERASED, current, remember(current), remember)
                blanked = known.select(*[
                    F.when(F.col("__kept"), F.col(c)).alias(c) if c in spec.business_columns else F.col(c)
                    for c in dimension.columns
                ])
                self.store.publish(spec.name, self.store.write_candidate(spec.name, blanked, "is_active"))
                return None, gone.agg(F.count_distinct("document_id")).first()[0]

            steps.run(1, "erase customers", erase)

            def clean():
                staging, lines = staging_table(spec.name), FACT_TABLES["b2c"]
                if self.store.current(staging):
                    self._stage(spec.name, self._without_erased(self.store.read(staging)))
                if self.store.current(staging_table(lines)):
                    self._stage(lines, self._coded(self.store.read(staging_table(lines))))
                return None, self.drop_superseded(spec.name) + self.store.drop_superseded(staging_table(lines))

            steps.run(2, "remove older copies", clean)
            return LoadOutcome("erase_customers", "Completed", self.store.current_rows(spec.name))

        return self._job("erase_customers", body)

    def _code(self, column: str) -> Column:
        """A one-way code of a customer id: below zero, so that it is never an id itself.

        Whoever can read the warehouse's secret can still test whether a given id
        was erased; without it, the codes say nothing.
        """
        secrets = RecordFolder(self.spark, f"{self.root}/secret")
        if not secrets.last():
            secrets.add(1, {"secret": uuid.uuid4().hex})
        digest = F.sha2(F.concat(F.lit(secrets.read(1)["secret"]), F.col(column).cast("string")).cast("binary"), 256)
        return -F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint") - 1

    def _without_erased(self, customers: DataFrame) -> DataFrame:
        if not self.store.current(ERASED):
            return customers
        erased = self.store.read(ERASED).select(F.col("document_id").alias("__code"))
        return customers.join(erased, self._code("document_id") == F.col("__code"), "left_anti")

    def _coded(self, orders: DataFrame) -> DataFrame:
        """Consumer orders or their lines, with the code in place of the id of an erased customer."""
        if not self.store.current(ERASED):
            return orders
        erased = self.store.read(ERASED).select(F.col("document_id").alias("__code")).distinct()
        coded = orders.join(erased, self._code("customer_id") == F.col("__code"), "left")
        return coded.withColumn("customer_id", F.coalesce("__code", "customer_id")).drop("__code")

    def known_orders(self, src: Sources, channel: Channel) -> DataFrame:
        """A channel's order headers; erased customers have their code for an id."""
        orders = src.table(channel.orders_table)
        return self._coded(orders) if channel is B2C else orders

    def buyers(self, channel: Channel) -> DataFrame:
        """Key, id and validity of every buyer version; erased customers have their code for an id."""
        spec = BUYER_DIMENSION[channel.name][0]
        columns = ["row_key", *spec.keys, "start_date", "end_date"]
        versions = self.store.read(spec.name).select(columns)
        if channel is B2C and self.store.current(ERASED):
            versions = versions.unionByName(self.store.read(ERASED).select(columns))
        return versions


# -- guarded publication and incremental facts ------------------------------------------
def publish_if_valid(
    warehouse: Warehouse, table: str, candidate: DataFrame, key_cols: tuple[str, ...] = ("row_key",),
    job_name: str | None = None, history_of: tuple[str, ...] = (),
) -> bool:
    """Write ``candidate`` apart, check its key, and publish it only if the check passes.

    With ``history_of``, the columns that name a dimension's member, the
    candidate's versions must also cover every day exactly once.

    The check (key unique and never NULL) runs on the written candidate, so
    what is checked is exactly what would be published.  On failure the
    previous version stays current and the failure is logged.
    """
    from starloom.operators.quality import check_primary_key

    job_name = job_name or f"publish_{table}"

    def body(steps: StepRunner) -> LoadOutcome:
        written_apart = steps.run(1, "write candidate", lambda: (warehouse.store.write_candidate(table, candidate), None))
        written = warehouse.store.read_candidate(written_apart)

        def check():
            bad = check_primary_key(written, table, key_cols).agg(F.count(F.lit(1))).first()[0]
            if bad:
                raise LoadFailed("KEY_CHECK_FAILED", f"{bad} key values of {table} are repeated or NULL")
            if history_of and (faults := history_faults(written, history_of).count()):
                raise LoadFailed("HISTORY_CHECK_FAILED", f"{faults} gaps or overlaps in the history of {table}")
            return None, 0

        steps.run(2, "check candidate", check)
        rows = written_apart.row_count
        steps.run(3, "publish", lambda: (warehouse.store.publish(table, written_apart), rows))
        return LoadOutcome(job_name, "Completed", rows)

    return warehouse._job(job_name, body).status == "Completed"


def facts_for_lines(
    orders: DataFrame, items: DataFrame, channel: Channel, buyer_dim: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Resolvable fact rows for a batch of item rows (totals summed over the batch's lines)."""
    return candidates_for_lines(orders, items, channel, buyer_dim, product_dim).where("resolved").drop("resolved")


def _batches(warehouse: Warehouse, table: str) -> RecordFolder:
    return RecordFolder(warehouse.spark, f"{warehouse.root}/applied_batches/{table}")


def is_applied(warehouse: Warehouse, table: str, batch_id: str) -> bool:
    applied = _batches(warehouse, table).rows("batch_id string, applied_at timestamp_ntz")
    return not applied.where(F.col("batch_id") == batch_id).isEmpty()


def upsert_facts(
    warehouse: Warehouse, channel: Channel, batch_facts: DataFrame, batch_id: str, base: TableVersion | None = None
) -> LoadOutcome:
    """Merge a batch of fact rows into a channel's facts by ``order_item_id``; a batch is applied once.

    Rows of the batch replace existing rows with the same id, new ids are
    inserted, nothing is deleted.  Only months that gain or lose a row are
    written.  ``base`` is the version that the caller looked at (default: the
    current one); if others have published since, the batch is merged into theirs.
    """
    store, table, key, job_name = warehouse.store, FACT_TABLES[channel.name], "order_item_id", f"upsert_{FACT_TABLES[channel.name]}"

    def body(steps: StepRunner) -> LoadOutcome:
        if is_applied(warehouse, table, batch_id):
            return LoadOutcome(job_name, "Completed", 0)
        month = order_month("datetime_of_order").alias("order_month")
        batch = stored(batch_facts.dropDuplicates([key]).select("*", month), "fact-batch")

        def merge(current: TableVersion | None) -> Change:
            months, rows = batch.select("order_month"), batch
            if current:
                existing = store.read(table, current)
                months = months.unionByName(existing.join(batch.select(key), key, "left_semi").select("order_month"))
            touched = [r[0] for r in months.distinct().collect()]  # one value a month
            if current:
                inside = F.col("order_month").isin([m for m in touched if m is not None])
                if None in touched:
                    inside = F.coalesce(inside, F.lit(True))
                rows = existing.where(inside).join(batch.select(key), key, "left_anti").select(batch.columns).unionByName(batch)
            return Change(warehouse._write_facts(table, rows), [partition("order_month", m) for m in touched])

        def write():
            current = base or store.current(table)
            change = merge(current)
            return (current, change), change.candidate.row_count

        current, change = steps.run(1, "merge touched months", write)
        steps.run(2, "publish", lambda: (store.update(table, current, change, merge), None))
        _batches(warehouse, table).append(lambda number: {"batch_id": batch_id, "applied_at": dt.datetime.now()})
        return LoadOutcome(job_name, "Completed", batch.count())

    return warehouse._job(job_name, body)


def upsert_order_lines(
    warehouse: Warehouse, orders: DataFrame, lines: DataFrame, channel: Channel,
    buyer_dim: DataFrame, product_dim: DataFrame, batch_id: str,
) -> bool:
    """Merge a batch of delivered order lines into the facts; returns False if already applied.

    The delivered lines are added to a table of their own, where the latest
    delivery of a line counts.  The facts of every order that the batch touches
    are rebuilt from all its lines so far, so an order whose lines arrive in
    several batches ends with one total.
    """
    if is_applied(warehouse, FACT_TABLES[channel.name], batch_id):
        return False
    store, kept = warehouse.store, f"lines_{channel.items_table}"
    delivered = lines.withColumn("delivery", F.lit(time.time_ns()))

    def add(current: TableVersion | None) -> Change:
        return Change(store.write_candidate(kept, delivered))

    current = store.current(kept)
    store.update(kept, current, add(current), add)
    known = store.read(kept).join(lines.select("order_id").distinct(), "order_id", "left_semi")
    latest = known.groupBy("order_item_id").agg(F.max_by(F.struct(*lines.columns), "delivery").alias("line")).select("line.*")
    outcome = upsert_facts(warehouse, channel, facts_for_lines(orders, latest, channel, buyer_dim, product_dim), batch_id)
    if outcome.status != "Completed":
        raise RuntimeError(outcome.error)
    return True
