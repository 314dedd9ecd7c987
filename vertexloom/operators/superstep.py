"""Bulk-synchronous vertex programs on DataFrames (Pregel-style supersteps).

A graph is a vertex DataFrame ``(id, <state...>, active)`` and an edge
DataFrame ``(src, dst, <attributes...>)``.  In every superstep each vertex
receives the combined messages sent to it in the previous step, computes its
new state from its old state, its inbox and the step number, and sends
messages along its out-edges (or to any id through an outbox column).
Messages sent in step ``k`` arrive in step ``k + 1``; messages to ids that
are no vertex are dropped after being counted as sent; every vertex is
updated in every step, active or not.

Physical plan of one step, chosen for very large graphs:

* The edge table is prepared once per run: repeated edges collapse into one
  row with a multiplicity, the edges of a high-degree source are split over
  several "salts", and the table is stored bucketed on ``(src, salt)``.
  It is never shuffled again.
* Sending joins the senders (shuffled on ``(id, salt)``, one copy per salt
  of a hub) with the stored edges; a source holding a large share of all
  edges is spread over many tasks instead of one.
* Messages are combined map-side (partial aggregation), shuffled on ``dst``
  and merged, so a hub target receives at most one partial value per task.
* The inbox is left-joined to the vertex state, which stays hash-partitioned
  on ``id`` from step to step, so only messages move.
* Each new state is written as a table bucketed on ``id`` into the
  session's shared checkpoint folder.  That cuts the plan (a step reads the
  previous state twice, so an uncut plan doubles every step), lets a run
  survive lost executors, and - unlike ``checkpoint()``, which forgets how
  its rows are partitioned - tells the planner that the stored rows are
  already hash-partitioned, so neither the state nor the edges are shuffled
  again.  A superseded step's table is dropped once its successor is written.
* Out-edges that vertices replace go into a table of their own, and each
  vertex knows which table holds its edges, so the others are not written
  again.  Once they are many or large, tables are merged.
* Stored edges are sorted by source.  When few vertices send, their ids are
  pushed into the scan, which then reads only the pages that hold them.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_
from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vertexloom.operators.combiners import Combiner, PagedList, PythonCombiner
from vertexloom.operators.run_records import FINISHED, last_recorded, mark
from vertexloom.session import default_partitions, shuffle_partitions, work_dir

# Edge rows (after collapsing repeats) a single source may keep in one salt.
DEFAULT_EDGE_CHUNK = 1 << 16
# Most sources (or targets) that may be treated as hubs; bounds the broadcast
# list of hubs to a few megabytes whatever the size of the graph.
MAX_HOT_KEYS = 100_000
# Collapsed edge rows per partition when the caller does not choose a count.
EDGES_PER_PARTITION = 2_000_000
# Tables of replaced edges that a run reads beside the first before it merges them.
MAX_CHANGES = 8
# With at most so many senders, a step reads only their edges, if there are more edges than are worth a job
# that finds the senders.
FEW_SENDERS = 1_000
QUICKLY_READ_EDGES = 2_000_000

DEG = "__deg"
SALTS = "__salts"
SALT = "__salt"
COPIES = "__copies"
PAGE = "__page"
SEND_SALT = "__send_salt"
# Number of the table with a vertex's out-edges: 0 for the first, then those of ``changes``.
EDGE_TABLE = "__edge_table"
INBOX = "inbox"
HAS_MAIL = "has_mail"
_MAIL = "__mail"
_SENDERS = "__senders"
_INTERNAL = (DEG, SALTS)


class DuplicateVertexError(ValueError):
    """Two vertex rows share one id, or an id is null."""


class NotQuietError(RuntimeError):
    """A run-until-quiet did not go quiet within its safety limit."""


@dataclass
class VertexProgram:
    """A vertex program expressed with Spark columns.

    ``state``: names of the state columns (besides ``id`` and ``active``).
    ``combiner``: how messages to one vertex fold into ``inbox``.
    ``update(step)``: new value of every state column and of ``active``;
    the expressions read the old state columns by name, ``inbox`` (the
    combined messages, or the combiner's default without mail) and
    ``has_mail``.  All of them read the old state.
    ``send(step)``: boolean over the new state: whether the vertex sends
    along each of its out-edges this step.
    ``message(step)``: payload per out-edge, over the new state of the sender
    and the edge attributes; each edge repetition sends one message.
    ``outbox``: optional state column of ``array<struct<dst, value>>``
    holding messages to any ids.
    ``rewires(step)``: boolean over the new state: whether the vertex replaces
    its out-edges this step.
    ``new_edges(step)``: what replaces each out-edge of such a vertex, an
    ``array<struct<dst, <attributes>>>`` over its new state and the edge; an
    empty array drops the edge.  Messages of the same step still go along the old edges.
    ``stats(step)``: extra per-step aggregates over the new state for the
    run history.
    """

    state: Sequence[str]
    combiner: Combiner | PagedList | PythonCombiner
    update: Callable[[int], Mapping[str, Column]]
    send: Callable[[int], Column] | None = None
    message: Callable[[int], Column] | None = None
    outbox: str | None = None
    rewires: Callable[[int], Column] | None = None
    new_edges: Callable[[int], Column] | None = None
    stats: Callable[[int], Mapping[str, Column]] | None = None

    def apply(self, joined: DataFrame, step: int, carry: Sequence[str]) -> DataFrame:
        """Compute the new state rows from the vertex-plus-inbox rows."""
        updates = dict(self.update(step))
        if "active" not in updates:
            raise ValueError("a vertex program must compute 'active'")
        columns = [F.col("id")]
        for name in list(self.state) + ["active"]:
            columns.append(updates[name].alias(name) if name in updates else F.col(name))
        columns.extend(F.col(c) for c in carry)
        return joined.select(*columns)


@dataclass
class PreparedEdges:
    """Edge table laid out for sending: collapsed, salted and stored bucketed on (src, salt).

    ``changes`` are later tables, each with all out-edges of the vertices that replaced theirs since.
    """

    table: DataFrame
    degrees: DataFrame  # src, __deg (messages per send), __salts
    attributes: list[str]
    partitions: int
    rows: int = 0
    changes: list[PreparedEdges] = field(default_factory=list)

    @property
    def parts(self) -> list[PreparedEdges]:
        return [self, *self.changes]


def auto_partitions(spark: SparkSession, edge_rows: int) -> int:
    """Partitions for a run sized to its edges: at least one per core, about
    ``EDGES_PER_PARTITION`` edges each.  They do not grow with the graph, so a
    join's hash table always fits."""
    least = min(default_partitions(spark), spark.sparkContext.defaultParallelism)
    return max(1, least, -(-edge_rows // EDGES_PER_PARTITION))


@dataclass
class RunResult:
    """Outcome of a run.

    ``vertices``: final ``id, <state...>, active``.
    ``history``: one row per executed step (when collected).
    ``quiet``: whether the last step sent nothing with no vertex active.
    ``last_step``: the last superstep executed.
    ``pending``: with ``keep_edges``, the messages the last step sent, ``dst, value, __copies``
    (lazy; feed them to :func:`run` with ``first_step=last_step + 1`` to resume).
    ``first_step``: the first superstep executed; None if a finished run was recorded already.
    ``edges``: with ``keep_edges``, the edges after the last step, ``src, dst, <attributes>, __copies``.
    """

    vertices: DataFrame
    history: DataFrame | None
    quiet: bool
    last_step: int
    pending: DataFrame | None
    state: DataFrame = field(repr=False, default=None)
    store: TableStore | None = field(repr=False, default=None)
    edges: DataFrame | None = field(repr=False, default=None)
    first_step: int | None = None

    def close(self) -> None:
        """Drop the tables that the run stored; ``vertices`` and ``pending`` cannot be read afterwards."""
        if self.store is not None:
            self.store.drop_all()


class TableStore:
    """Bucketed Parquet tables of one run, under the shared checkpoint folder.

    Only tables this store wrote are ever dropped, together with their files.
    """

    def __init__(self, spark: SparkSession, purpose: str = "supersteps", root: str | None = None):
        self.spark = spark
        self.root = root or work_dir(spark, purpose)
        self.prefix = f"vertexloom_{uuid.uuid4().hex[:12]}"
        self._paths: dict[str, str] = {}

    def save(self, df: DataFrame, name: str, buckets: int, keys: Sequence[str], sort: str | None = None) -> DataFrame:
        table = f"{self.prefix}_{name}"
        path = f"{self.root}/{name}"
        writer = df.write.format("parquet").bucketBy(buckets, *keys)
        if sort is not None:
            writer = writer.sortBy(sort)
        writer.option("path", path).saveAsTable(table)
        self._paths[table] = path
        return self.spark.table(table)

    def drop_all(self) -> None:
        for table in list(self._paths):
            self.drop(table.removeprefix(f"{self.prefix}_"))

    def drop(self, name: str) -> None:
        """Drop a table this store wrote, with its files."""
        table = f"{self.prefix}_{name}"
        path = self._paths.pop(table, None)
        if path is None:
            return
        self.spark.sql(f"DROP TABLE IF EXISTS `{table}`")
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def check_unique_ids(vertices: DataFrame) -> None:
    """Fail clearly when ids repeat or are null (one grouped probe job)."""
    bad = (
        vertices.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | F.col("id").isNull())
        .limit(3)
        .collect()
    )
    if bad:
        shown = ", ".join(f"{row['id']!r} x{row['n']}" for row in bad)
        raise DuplicateVertexError(f"vertex ids must be unique and non-null: {shown}")


def prepare_edges(
    edges: DataFrame,
    *,
    num_partitions: int | None = None,
    edge_chunk: int = DEFAULT_EDGE_CHUNK,
    paged: PagedList | None = None,
    store: TableStore | None = None,
    name: str = "edges",
) -> PreparedEdges:
    """Collapse repeated edges, salt hub sources, partition on (src, salt) and store.

    ``edges`` has ``src, dst`` plus attribute columns and optionally an
    existing ``__copies`` multiplicity.

    Only sources with more than ``chunk`` collapsed edges get more than one
    salt.  The chunk grows with the edge count so that at most
    ``MAX_HOT_KEYS`` sources can qualify; that bound makes the list of hot
    sources safe to broadcast, so salts are attached without shuffling the
    edges by source (which would put a hub's edges in one task).  The same
    holds for the pages of hub targets in whole-inbox delivery.
    """
    attributes = [c for c in edges.columns if c not in ("src", "dst", COPIES)]
    copies = F.col(COPIES) if COPIES in edges.columns else F.lit(1).cast("bigint")
    # Kept for the two passes below (degrees, then the stored table), then released.
    collapsed = edges.groupBy("src", "dst", *attributes).agg(F.sum(copies).alias(COPIES)).persist()
    counted = collapsed.groupBy("src").agg(
        F.sum(COPIES).alias(DEG), F.count(F.lit(1)).alias("__rows")
    )
    if store is not None:
        counted = store.save(counted, f"{name}_degrees", num_partitions or default_partitions(edges.sparkSession), ["src"])
    # The edge total comes from the (much smaller) degree table.
    totals = counted.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(DEG), F.lit(0)).alias("copies"),
    ).collect()[0]
    rows, total_copies = totals["rows"], totals["copies"]
    if num_partitions is None:
        num_partitions = auto_partitions(edges.sparkSession, rows)
    chunk = max(edge_chunk, -(-rows // MAX_HOT_KEYS))
    degrees = counted.select(
        "src",
        DEG,
        F.greatest(F.lit(1), F.ceil(F.col("__rows") / F.lit(chunk))).cast("int").alias(SALTS),
    )
    hot_sources = degrees.where(F.col(SALTS) > 1).select("src", SALTS)
    salted = (
        collapsed.join(F.broadcast(hot_sources), "src", "left")
        .withColumn(SALTS, F.coalesce(F.col(SALTS), F.lit(1)))
        .withColumn(SALT, F.pmod(F.xxhash64("dst", *attributes), F.col(SALTS).cast("long")).cast("int"))
    )
    if paged is not None:
        # In-degrees count repeats, so the bound uses the total of all copies.
        page_rows = max(paged.page_size, -(-total_copies // MAX_HOT_KEYS))
        hot_targets = (
            collapsed.groupBy("dst")
            .agg(F.sum(COPIES).alias("__in"))
            .where(F.col("__in") > page_rows)
            .select("dst", F.ceil(F.col("__in") / F.lit(page_rows)).alias("__pages"))
        )
        salted = salted.join(F.broadcast(hot_targets), "dst", "left").withColumn(
            PAGE,
            F.pmod(F.xxhash64("src", *attributes), F.coalesce(F.col("__pages"), F.lit(1))).cast("int"),
        )
    cols = ["src", SALT, "dst", *attributes, COPIES] + ([PAGE] if paged is not None else [])
    table = salted.select(*cols).repartition(num_partitions, "src", SALT)
    if store is not None:
        table = store.save(table, name, num_partitions, ["src", SALT], sort="src")
    collapsed.unpersist()
    return PreparedEdges(table=table, degrees=degrees, attributes=attributes, partitions=num_partitions, rows=rows)


def with_degrees(vertices: DataFrame, edges: PreparedEdges | None) -> DataFrame:
    """The vertices with what sending along ``edges`` needs: their out-degree and salts."""
    if edges is None:
        return vertices.withColumn(DEG, F.lit(0).cast("bigint")).withColumn(SALTS, F.lit(1))
    return vertices.join(edges.degrees.withColumnRenamed("src", "id"), "id", "left").select(
        *[F.col(c) for c in vertices.columns],
        F.coalesce(F.col(DEG), F.lit(0).cast("bigint")).alias(DEG),
        F.coalesce(F.col(SALTS), F.lit(1)).alias(SALTS),
    )


def _per_salt(vertices: DataFrame) -> DataFrame:
    """One row for each salt that a vertex's edges are split over."""
    return vertices.withColumn(SEND_SALT, F.explode(F.sequence(F.lit(0), F.col(SALTS) - 1)))


def replaced_edges(state: DataFrame, edges: PreparedEdges, program: VertexProgram, step: int) -> DataFrame:
    """The new out-edges of the vertices that replace theirs in ``step`` (lazy)."""
    columns = ["dst", *edges.attributes]
    changing = _per_salt(state.where(program.rewires(step)))
    found = []
    for number, part in enumerate(edges.parts):
        e, own = part.table, changing.where(F.col(EDGE_TABLE) == number)
        kind = T.ArrayType(T.StructType([e.schema[c] for c in columns]))
        joined = own.hint("shuffle_hash").join(e, (own["id"] == e["src"]) & (own[SEND_SALT] == e[SALT]))
        new = joined.select("src", F.explode(program.new_edges(step).cast(kind)).alias("edge"), COPIES)
        found.append(new.select("src", "edge.*", COPIES))
    return reduce(DataFrame.unionByName, found)


def current_edges(state: DataFrame, edges: PreparedEdges, first: int = 0) -> DataFrame:
    """The edges in use, without replaced ones, from table number ``first`` on: ``src, dst, <attributes>, __copies`` (lazy)."""
    columns, found = ["src", "dst", *edges.attributes, COPIES], []
    for number, part in enumerate(edges.parts):
        if number < first:
            continue
        table = part.table
        if number < len(edges.changes):
            moved = state.where(F.col(EDGE_TABLE) > number).select(F.col("id").alias("src"))
            stale = _per_salt(part.degrees.join(moved, "src")).select("src", F.col(SEND_SALT).alias(SALT))
            table = table.join(stale, ["src", SALT], "left_anti")
        found.append(table.select(*columns))
    return reduce(DataFrame.unionByName, found)


def _moved(state: DataFrame, moves: Column, part: PreparedEdges, number: int) -> DataFrame:
    """The state once the edges of the vertices that ``moves`` tells are those in ``part``, table ``number`` (lazy)."""
    new = part.degrees.select(F.col("src").alias("id"), F.col(DEG).alias("__new_deg"), F.col(SALTS).alias("__new_salts"))
    now = {DEG: F.coalesce("__new_deg", F.lit(0).cast("bigint")), SALTS: F.coalesce("__new_salts", F.lit(1)), EDGE_TABLE: F.lit(number)}
    return state.withColumn("__moves", F.coalesce(moves, F.lit(False))).join(new, "id", "left").select(
        *[F.when(F.col("__moves"), now[c]).otherwise(F.col(c)).alias(c) if c in now else F.col(c) for c in state.columns]
    )


def replace_edges(
    state: DataFrame, edges: PreparedEdges, program: VertexProgram, step: int, prepare: Callable[[DataFrame, str], PreparedEdges]
) -> tuple[DataFrame, PreparedEdges, int]:
    """Store the edges that vertices replace in ``step``: the state that knows them (lazy), all edges, and how
    many of the tables in ``edges.parts`` are still in use.

    Only the new edges are written.  More than ``MAX_CHANGES`` such tables become one, and once they
    hold more edges than the first table, all are merged.  ``prepare(edges, name)`` lays out and stores edges.
    """
    change = prepare(replaced_edges(state, edges, program, step), f"edges_{step}")
    changes = [*edges.changes, change]
    state = _moved(state, program.rewires(step), change, len(changes))
    edges = replace(edges, changes=changes)
    large = sum(part.rows for part in changes) > edges.rows
    if not large and len(changes) <= MAX_CHANGES:
        return state, edges, len(changes)
    first = 0 if large else 1
    merged = prepare(current_edges(state, edges, first), f"edges_{step}_merged")
    state = _moved(state, F.col(EDGE_TABLE) >= first, merged, first)
    return state, merged if large else replace(edges, changes=[merged]), first


def _among(column: str, values: Sequence) -> Column:
    """Whether the column is one of the values, in lists short enough to be looked up in the pages' statistics."""
    values = sorted(values)
    return reduce(or_, [F.col(column).isin(values[at : at + 10]) for at in range(0, len(values), 10)], F.lit(False))


def send_messages(
    state: DataFrame, edges: PreparedEdges | None, program: VertexProgram, step: int, only: Sequence | None = None
) -> DataFrame | None:
    """Messages the given state sends in ``step``: ``dst, value, __copies`` (lazy).

    ``only`` are the ids of all vertices that send along edges, if they are few; other edges are not read.
    """
    parts: list[DataFrame] = []
    for number, part in enumerate(edges.parts if program.send is not None and edges is not None else []):
        sending = state.where(program.send(step))
        senders = _per_salt(sending.where(F.col(EDGE_TABLE) == number) if edges.changes else sending)
        e = part.table if only is None else part.table.where(_among("src", only))
        # Build the hash table from the senders (about one row per vertex) and
        # stream the much larger edge table through it, unsorted.
        joined = senders.hint("shuffle_hash").join(
            e, (senders["id"] == e["src"]) & (senders[SEND_SALT] == e[SALT]), "inner"
        )
        cols = [F.col("dst"), program.message(step).alias("value"), F.col(COPIES)]
        if PAGE in e.columns:
            cols.append(F.col(PAGE))
        parts.append(joined.select(*cols))
    if program.outbox is not None:
        out = state.select(F.explode(program.outbox).alias("__m")).select(
            F.col("__m.dst").alias("dst"),
            F.col("__m.value").alias("value"),
            F.lit(1).cast("bigint").alias(COPIES),
        )
        if parts and PAGE in parts[0].columns:
            out = out.withColumn(PAGE, F.lit(0))
        parts.append(out)
    if not parts:
        return None
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def combine_messages(messages: DataFrame, combiner: Combiner | PagedList | PythonCombiner) -> DataFrame:
    """Fold messages per target: ``dst, inbox, __mail``."""
    copies = F.col(COPIES) if COPIES in messages.columns else F.lit(1).cast("bigint")
    if isinstance(combiner, PagedList):
        page = F.col(PAGE) if PAGE in messages.columns else F.lit(0)
        # Repeats of one message fill pages of their own, so none exceeds the page size.
        size, part = combiner.page_size, F.col("__part")
        pages = (
            messages.select(
                "dst", page.alias(PAGE), "value", copies.alias(COPIES), F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((copies - 1) / size))).alias("__part")
            )
            .withColumn("value", F.array_repeat("value", F.least(F.lit(size), F.col(COPIES) - part * size).cast("int")))
            .groupBy("dst", PAGE, "__part")
            .agg(F.flatten(F.collect_list("value")).alias("values"))
            .select("dst", combiner.reduce_page(F.col("values")).alias("page_value"))
        )
        folded = pages.groupBy("dst").agg(combiner.merge(F.col("page_value")).alias(INBOX))
    elif isinstance(combiner, PythonCombiner):
        folded = combiner.combine(messages.select("dst", "value", copies.alias("copies"))).withColumnRenamed("folded", INBOX)
    else:
        folded = messages.groupBy("dst").agg(combiner.aggregate(F.col("value"), copies).alias(INBOX))
    return folded.withColumn(_MAIL, F.lit(True))


def deliver(
    vertices: DataFrame, inbox: DataFrame | None, combiner: Combiner | PagedList | PythonCombiner
) -> DataFrame:
    """Attach each vertex's inbox (or the default) and ``has_mail``; drop unknown targets."""
    if inbox is None:
        return vertices.withColumn(INBOX, combiner.default).withColumn(HAS_MAIL, F.lit(False))
    joined = vertices.join(inbox.hint("shuffle_hash"), vertices["id"] == inbox["dst"], "left")
    has_mail = F.coalesce(F.col(_MAIL), F.lit(False))
    return joined.select(
        *[vertices[c] for c in vertices.columns],
        F.when(has_mail, F.col(INBOX)).otherwise(combiner.default).alias(INBOX),
        has_mail.alias(HAS_MAIL),
    )


def _cast_like(df: DataFrame, schema: T.StructType) -> DataFrame:
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(
        *[
            F.col(c).cast(types[c]).alias(c) if c in types and df.schema[c].dataType != types[c] else F.col(c)
            for c in df.columns
        ]
    )


def _stat_columns(program: VertexProgram, step: int) -> list[Column]:
    """Aggregates of one step over the new state: messages sent, active vertices
    and the program's own statistics."""
    sent = F.lit(0).cast("bigint")
    if program.send is not None:
        sent = sent + F.coalesce(F.sum(F.when(program.send(step), F.col(DEG)).otherwise(F.lit(0))), F.lit(0))
    if program.outbox is not None:
        sent = sent + F.coalesce(F.sum(F.coalesce(F.size(program.outbox), F.lit(0))), F.lit(0))
    aggs = [
        sent.cast("bigint").alias("messages_sent"),
        F.count_if(F.col("active")).cast("bigint").alias("active"),
    ]
    if program.send is not None:
        aggs.append(F.count_if(program.send(step) & (F.col(DEG) > 0)).alias(_SENDERS))
    if program.rewires is not None:
        aggs.append(F.count_if(program.rewires(step)).cast("bigint").alias("rewiring"))
    if program.stats is not None:
        aggs.extend(col.alias(name) for name, col in program.stats(step).items())
    return aggs


def _skips_edges(edges: PreparedEdges | None) -> bool:
    """Whether a step with few senders should look them up to read only their edges."""
    if edges is None or sum(part.rows for part in edges.parts) <= QUICKLY_READ_EDGES:
        return False
    return isinstance(edges.table.schema["src"].dataType, (T.IntegralType, T.StringType))


def run(
    vertices: DataFrame,
    edges: DataFrame | None,
    program: VertexProgram,
    *,
    messages: DataFrame | None = None,
    first_step: int = 0,
    last_step: int = 10,
    until_quiet: bool = False,
    max_steps: int | None = None,
    num_partitions: int | None = None,
    collect_history: bool = False,
    edge_chunk: int = DEFAULT_EDGE_CHUNK,
    edge_partitions: int | None = None,
    validate: bool = True,
    prepared: PreparedEdges | None = None,
    keep_edges: bool = False,
    after_step: Callable[[int, DataFrame], None] | None = None,
    record: str | None = None,
) -> RunResult:
    """Run ``program`` over the graph.

    Fixed mode (default) executes supersteps ``first_step`` through
    ``last_step`` whatever the state, and at least one step.  With
    ``until_quiet`` the run continues until a step sends nothing while no
    vertex is active; ``max_steps`` is then a safety limit that raises
    :class:`NotQuietError`.  ``messages`` (``dst, value[, __copies]``) are
    delivered in the first step, which lets a stopped run resume.

    ``num_partitions`` is the bucket count of the stored state (and of each
    step's message shuffle); without it the run sizes itself to its edges.
    ``edge_partitions`` (default: the same) buckets the edge table; keep it at
    least ``num_partitions`` so the planner shuffles the senders to the
    edges, never the edges to the senders.

    ``after_step(step, state)`` is called with the stored state of every step; an exception
    that it raises ends the run.

    With ``record``, a folder from :func:`~vertexloom.operators.run_records.record_folder`, the run starts after
    the last superstep that an earlier run with the same folder stored whole, and if that run had finished,
    returns its vertices.  Programs that replace edges cannot be recorded.

    When the run ends, its stored edge table is dropped unless ``keep_edges`` is set,
    which reading ``pending`` or ``edges`` of the result needs.
    """
    spark = vertices.sparkSession
    if validate:
        check_unique_ids(vertices)
    recorded = None
    if record is not None:
        if program.rewires is not None:
            raise ValueError("a program that replaces edges cannot be recorded")
        recorded = last_recorded(spark, record)
        if recorded is not None and recorded.finished:
            kept = spark.read.parquet(recorded.path)
            return RunResult(kept.select("id", *program.state, "active"), None, until_quiet, recorded.step, None, state=kept)
    store = TableStore(spark, root=record and f"{record}/{uuid.uuid4().hex}")
    paged = program.combiner if isinstance(program.combiner, PagedList) else None
    if prepared is None and edges is not None:
        prepared = prepare_edges(
            edges,
            num_partitions=edge_partitions or num_partitions,
            edge_chunk=edge_chunk,
            paged=paged,
            store=store,
        )
    if num_partitions is not None:
        parts = num_partitions
    elif prepared is not None:
        parts = prepared.partitions
    else:
        parts = min(default_partitions(spark), spark.sparkContext.defaultParallelism)
    with shuffle_partitions(spark, parts):
        carry, edge_tables = list(_INTERNAL), ["edges"]
        state = vertices
        if DEG not in state.columns:
            state = with_degrees(state, prepared)
        if program.rewires is not None:
            carry.append(EDGE_TABLE)
            state = state.withColumn(EDGE_TABLE, F.lit(0))
        schema = state.schema
        state = state.repartition(parts, "id")
        superseded: list[str] = []

        history: list[dict] = []
        pending = messages
        if recorded is not None:
            state = with_degrees(spark.read.parquet(recorded.path).drop(*_INTERNAL), prepared)
            pending, first_step = send_messages(state, prepared, program, recorded.step), recorded.step + 1
            state = state.repartition(parts, "id")
        step = first_step
        quiet = False
        limit = max_steps
        while True:
            started = time.monotonic()
            inbox = combine_messages(pending, program.combiner) if pending is not None else None
            joined = deliver(state, inbox, program.combiner)
            new_state = _cast_like(program.apply(joined, step, carry), schema)
            observation = None
            if collect_history or until_quiet or program.rewires is not None:
                # Counted while the step is written: no second pass over the state.
                observation = Observation(f"superstep_{step}")
                new_state = new_state.observe(observation, *_stat_columns(program, step))
            state = stored = store.save(new_state, f"state_{step}", parts, ["id"])
            for table in superseded:
                store.drop(table)
            current = f"state_{step}"
            superseded = [current]
            if after_step is not None:
                after_step(step, state)
            only, rewiring = None, False
            if observation is not None:
                stats = dict(observation.get)
                if 0 < stats.pop(_SENDERS, 0) <= FEW_SENDERS and _skips_edges(prepared):
                    only = [row["id"] for row in state.where(program.send(step) & (F.col(DEG) > 0)).select("id").collect()]
                stats["step"] = step
                stats["seconds"] = round(time.monotonic() - started, 3)
                history.append(stats)
                quiet = stats["messages_sent"] == 0 and stats["active"] == 0
                rewiring = prepared is not None and stats.get("rewiring", 0) > 0
            sent = send_messages(state, prepared, program, step, only)
            if rewiring:

                def prepare(new: DataFrame, name: str) -> PreparedEdges:
                    edge_tables.append(name)
                    return prepare_edges(
                        new, num_partitions=prepared.partitions, edge_chunk=edge_chunk, paged=paged, store=store, name=name
                    )

                state, prepared, merged_from = replace_edges(state, prepared, program, step, prepare)
                # Merged tables stay until the messages sent along them are delivered.
                for name in edge_tables[merged_from:-1]:
                    superseded += [name, f"{name}_degrees"]
                edge_tables = [*edge_tables[:merged_from], edge_tables[-1]]
            done = quiet if until_quiet else step >= last_step
            if done:
                break
            if until_quiet and limit is not None and step - first_step + 1 >= limit:
                raise NotQuietError(
                    f"run did not go quiet within {limit} supersteps (last step {step})"
                )
            pending = sent
            step += 1

    if record is not None:
        mark(spark, store.root, FINISHED)
    if not keep_edges:
        for table in {*superseded, *edge_tables, *[f"{name}_degrees" for name in edge_tables]} - {current}:
            store.drop(table)
    result_cols = ["id", *program.state, "active"]
    history_df = None
    if history:
        fields = ["step", "messages_sent", "active"] + [
            k for k in history[0] if k not in ("step", "messages_sent", "active", "seconds")
        ] + ["seconds"]
        history_df = spark.createDataFrame([tuple(h[k] for k in fields) for h in history], fields)
    return RunResult(
        vertices=stored.select(*result_cols),
        history=history_df,
        quiet=quiet,
        last_step=step,
        pending=sent if keep_edges else None,
        state=stored,
        store=store,
        first_step=first_step,
        edges=current_edges(state, prepared) if keep_edges and prepared is not None else None,
    )
