"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.llm.tables import SCHEMAS
from tallyhouse.operators.frames import parse_columns

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = """
    key row it size serial text_hash fingerprint group label kept n_words rate copies target weight pos priority seed
    context item_id ids start data host path rule verdict name word field value body content first original part turns
    earlier draw grade features findings _rank _slice dotted.name
""".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, length=80):
    """Generate deterministic multiline text from pseudowords and English stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tus bel or añ öp ví".split()

    def random_word():
        return (
            rng.choice("the of and to in".split())
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )

    return "".join(
        random_word() + (".\n" if position % 17 == 16 else " ")
        for position in range(length)
    ).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two  WORDS\n",
    "ÉCOLE école İ ß Σ 😀 中文 no\u00a0break em\u2003space next\u0085line sep\x1cbyte nul\x00byte e\u0301",
    "<|endoftext|> it's 12.5% of <|im_end|> a|b #tag",
    "x" * 70_000,
    generate_text("very long", 60_000),
]


def make_table(spark, name_or_columns, rows, partitions=3):
    """Create a DataFrame from tuples, filling any missing trailing columns with nulls."""
    schema = parse_columns(SCHEMAS.get(name_or_columns, name_or_columns))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).repartition(partitions)


def edge_case_rows(first_id=1000):
    """Return (id, text) rows covering every edge-case text, a duplicate row, a duplicate id and null ids."""
    duplicate_row = (first_id - 1, generate_text("repeated"))
    duplicate_id_rows = [
        (first_id - 2, generate_text("reused")),
        (first_id - 2, generate_text("again")),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, generate_text("nameless")),
        (None, None),
    ]


def with_conflicting_columns(frame):
    return frame.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in frame.columns
        ],
    )


def collect_multiset(frame, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, (frame.select(*columns) if columns else frame).collect()))


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()
