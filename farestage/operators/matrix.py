"""The origin-destination matrix: sorted axes, zero-filled blocks and the wide form.

The matrix is kept sparse. Its zeros are generated only for the cells asked for, and only after the
last shuffle: what travels is a strip of up to ``STRIP_WIDTH`` neighbouring cells per row.
"""

from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from farestage.functions.arithmetic import constant_array, or_zero
from farestage.operators.flows import PAIR
from farestage.operators.spreading import explode_range, spread, with_position
from farestage.scratch import materialize

STRIP_WIDTH = 64


@dataclass(frozen=True)
class Block:
    """Rows and columns of the matrix, bounded like Python slices: negatives count from the end."""

    start_row: int = 0
    end_row: int = 20
    start_col: int = 0
    end_col: int = 20


DEFAULT_BLOCK = Block()


def origin_list(origins: DataFrame) -> DataFrame:
    """Each distinct ``from_stage`` with its place on the sorted axis. The first is the default."""
    placed = with_position(
        origins.select("from_stage").distinct(), ["from_stage"], "row_pos"
    )
    return with_default_choice(placed.withColumn("row_pos", col("row_pos").cast("int")))


def with_default_choice(origins: DataFrame) -> DataFrame:
    """Mark the origin in the first row as the one selected when the user picks none."""
    return origins.withColumn("is_default", col("row_pos") == 0)


class PairGrid:
    """Pair counts with a row per origin and a column per destination, each sorted by code point.

    ``smallest`` and ``largest`` are taken over all cells, so an absent pair makes the smallest 0.
    """

    def __init__(self, pairs: DataFrame) -> None:
        self.pairs = materialize(pairs)
        labels = self.pairs.select(posexplode(array(*PAIR)).alias("axis", "stage"), "*")
        self._labels = materialize(
            labels.groupBy("axis", "stage").agg(
                F.count("*").alias("filled"),
                F.min("ticket_count").alias("smallest"),
                F.max("ticket_count").alias("largest"),
            )
        )
        is_origin = col("axis") == 0
        self.n_rows, self.n_cols, filled, smallest, self.largest = self._labels.agg(
            count_if(is_origin),
            count_if(~is_origin),
            or_zero(F.sum(when(is_origin, col("filled")))),
            F.min("smallest"),
            F.max("largest"),
        ).first()
        self.smallest = smallest if filled == self.n_rows * self.n_cols else 0

    @property
    def origins(self) -> DataFrame:
        """Each ``from_stage`` with its ``row_pos``."""
        return self._axes.filter(col("axis") == 0).select(
            col("stage").alias("from_stage"),
            col("position").cast("int").alias("row_pos"),
        )

    @property
    def destinations(self) -> DataFrame:
        """Each ``to_stage`` with its ``col_pos``."""
        return self._axes.filter(col("axis") == 1).select(
            col("stage").alias("to_stage"),
            (col("position") - self.n_rows).cast("int").alias("col_pos"),
        )

    def summary(self) -> DataFrame:
        """One row with the matrix's size and its smallest and largest cell."""
        return self._one_row(
            n_rows=self.n_rows,
            n_cols=self.n_cols,
            smallest=self.smallest,
            largest=self.largest,
        )

    def block(self, bounds: Block = DEFAULT_BLOCK) -> DataFrame:
        """The cells of one block. ``intensity`` scales their counts over the whole matrix.

        The block's own row and column names are fetched first, to read only the pairs between them.
        """
        rows = range(self.n_rows)[bounds.start_row : bounds.end_row]
        cols = range(self.n_cols)[bounds.start_col : bounds.end_col]
        cells = self.pairs.sparkSession.range(len(rows) * len(cols))
        pairs = self.pairs
        places = (floor(col("id") / len(cols)), col("id") % len(cols))
        for axis, (stage, shown, place) in enumerate(zip(PAIR, (rows, cols), places)):
            labels = (
                self._labels.filter(col("axis") == axis)
                .select("stage")
                .orderBy("stage")
            )
            names = [
                name for (name,) in labels.offset(shown.start).take(len(shown))
            ] or [None]
            cells = cells.withColumn(
                stage, constant_array(names, "string")[place.cast("int")]
            )
            pairs = pairs.filter(col(stage).between(names[0], names[-1]))
        return cells.join(pairs, PAIR, "left").select(
            *PAIR,
            or_zero("ticket_count").alias("ticket_count"),
            (rows.start + places[0]).cast("int").alias("row_pos"),
            (cols.start + places[1]).cast("int").alias("col_pos"),
            self._intensity(or_zero("ticket_count")),
        )

    def all_cells(self) -> DataFrame:
        """Every origin with every destination."""
        return self.requested_blocks(
            self._one_row(**asdict(Block(0, self.n_rows, 0, self.n_cols)))
        )

    def requested_blocks(self, requests: DataFrame, *keys: str) -> DataFrame:
        """The cells that each row of ``requests`` asks for, labelled with its ``keys``.

        A request has the columns of :class:`Block`; a null bound takes the default.
        """
        return self._cells(requests, *keys)

    def wide(self) -> DataFrame:
        """A row per origin, with ``ticket_counts`` for all destinations in axis order."""
        filled = col("filled")

        def after_its_zeros(cell: Column, index: Column) -> Column:
            previous = coalesce(get(filled, index - 1)["col_pos"], lit(-1))
            return array_append(
                _zeros(cell["col_pos"] - previous - 1), cell["ticket_count"]
            )

        trailing_zeros = _zeros(self.n_cols - 1 - element_at(filled, -1)["col_pos"])
        counts = concat(flatten(transform(filled, after_its_zeros)), trailing_zeros)
        return (
            spread(self._filled_cells(), "row_pos")
            .groupBy("from_stage", "row_pos")
            .agg(
                sort_array(collect_list(struct("col_pos", "ticket_count"))).alias(
                    "filled"
                )
            )
            .select("from_stage", "row_pos", counts.alias("ticket_counts"))
        )

    def headings(self) -> DataFrame:
        """The destination names in axis order: the header row that goes with :meth:`wide`."""
        return self.destinations.agg(
            sort_array(collect_list("to_stage")).alias("names")
        )

    @cached_property
    def _axes(self) -> DataFrame:
        """Both axes, numbered in one go: the origins first, then the destinations."""
        return with_position(
            self._labels.select("axis", "stage"), ["axis", "stage"], "position"
        )

    def _intensity(self, count: Column) -> Column:
        smallest, largest = (
            lit(end).cast("long") for end in (self.smallest, self.largest)
        )
        return try_divide(count - smallest, largest - smallest).alias("intensity")

    def _cells(self, requests: DataFrame, *keys: str) -> DataFrame:
        blocks = requests.select(
            *keys,
            *(_resolve(name, self.n_rows) for name in ("start_row", "end_row")),
            *(_resolve(name, self.n_cols) for name in ("start_col", "end_col")),
        ).filter(col("start_col") < col("end_col"))
        crossed = sequence(_strip(col("start_col")), _strip(col("end_col") - 1))
        strips = explode_range(
            blocks.withColumn("strip", explode(crossed)),
            col("start_row"),
            col("end_row"),
            "row_pos",
        ).withColumn("row_pos", col("row_pos").cast("int"))

        strip_start = col("strip") * STRIP_WIDTH
        wanted = sequence(
            greatest("start_col", strip_start),
            least("end_col", strip_start + STRIP_WIDTH) - 1,
        )
        count = or_zero(try_element_at("counts", "col_pos"))
        return (
            strips.join(self._strip_counts(), ["row_pos", "strip"], "left")
            .join(self.origins, "row_pos", "left")
            .join(self._strip_names(), "strip", "left")
            .withColumn("col_pos", explode(wanted))
            .select(
                *keys,
                "from_stage",
                col("names")[col("col_pos") - strip_start].alias("to_stage"),
                count.alias("ticket_count"),
                "row_pos",
                "col_pos",
                self._intensity(count),
            )
        )

    def _one_row(self, **numbers: int | None) -> DataFrame:
        columns = [
            lit(number).cast("long").alias(name) for name, number in numbers.items()
        ]
        return self.pairs.sparkSession.range(1, numPartitions=1).select(columns)

    def _filled_cells(self) -> DataFrame:
        return self.pairs.join(self.origins, "from_stage").join(
            self.destinations, "to_stage"
        )

    def _strip_counts(self) -> DataFrame:
        counts = map_from_entries(collect_list(struct("col_pos", "ticket_count")))
        strip = _strip(col("col_pos")).alias("strip")
        return (
            self._filled_cells().groupBy("row_pos", strip).agg(counts.alias("counts"))
        )

    def _strip_names(self) -> DataFrame:
        strip = _strip(col("col_pos")).alias("strip")
        names = sort_array(collect_list("to_stage"))
        return self.destinations.groupBy(strip).agg(names.alias("names"))


def _resolve(name: str, axis_size: int) -> Column:
    """A requested bound as a position from 0 to the axis size."""
    bound = coalesce(name, lit(getattr(DEFAULT_BLOCK, name)))
    from_start = when(bound < 0, bound + axis_size).otherwise(bound)
    return least(greatest(from_start, lit(0)), lit(axis_size)).cast("int").alias(name)


def _strip(col_pos: Column) -> Column:
    return floor(col_pos / STRIP_WIDTH).cast("int")


def _zeros(length: Column) -> Column:
    return array_repeat(lit(0).cast("long"), length)
