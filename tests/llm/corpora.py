"""Helpers for building small test corpora. All text in this module is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators also use internally.
COLLIDING_COLUMN_NAMES = """
    key row text_hash start end removed kept node root rank digest position hash tokens count
    component_id score license verdict host ids
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "123 ...",
    "Ünï çödé 漢字 🙂\u00a0 end",
    "a\0b\r\n",
    "z" * 3000,
]


def random_text(seed, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def make_df(spark: SparkSession, rows, **column_types: pa.DataType) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that expose name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_cols = {
        name: lit("extra")
        for name in [*COLLIDING_COLUMN_NAMES, "odd.name"]
        if name not in column_types
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_cols)


def documents(spark: SparkSession, rows, **extra_types: pa.DataType) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and any extra columns using :func:`make_df`."""
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), **extra_types)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def connected_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node index in each node's connected component."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return [min(component) for component in components]
