"""Helpers for building small test corpora. All text is synthetic, generated from random syllables."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa

SYLLABLES = {
    "ka": "ka ki ku ko mi mu no na ta to shi ru".split(),
    "ör": "ör sch ün ber ge lich tz äu ein heit pf ß".split(),
    "él": "él eau que oi ment ai è tre ç ou vi aux".split(),
}
LONG_TEXT_WORD_COUNT = 120_000


def words(seed: object, count: int, language: str = "ka") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(seed: object, word_count: int, language: str = "ka") -> str:
    return " ".join(words(seed, word_count, language))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def apply_random_edits(
    tokens: Sequence[str], num_edits: int, seed: object
) -> list[str]:
    """Return a copy of ``tokens`` with ``num_edits`` random single-word substitutions, insertions or deletions."""
    rng = random.Random(str(seed))
    result = list(tokens)
    for edit_index in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(result)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        result[position : position + num_deleted] = [
            f"edit{edit_index}x{rng.randrange(10**6)}"
        ] * num_inserted
    return result


def table(spark, rows: Iterable[tuple], **column_types: pa.DataType):
    columns = list(zip(*rows)) or [[] for _ in column_types]
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), schema=pa.schema(column_types))
    )


def documents(spark, rows: Iterable[tuple], partitions: int = 3):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string()).repartition(
        partitions
    )


def with_clashing_columns(docs_df, *extra_names: str):
    """Add columns whose names collide with those an operator uses internally."""
    common_names = (
        "row_key",
        "row",
        "count",
        "label",
        "score",
        "start",
        "end",
        "first",
    )
    return docs_df.selectExpr(
        "*",
        *(
            f"'clash' AS `{name}`"
            for name in dict.fromkeys((*common_names, *extra_names))
        ),
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty, blank, tiny and very long texts, a duplicate row, a duplicate ID and a 64-bit ID."""
    duplicate_text = generate_text("twice", 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "x"),
        (5, "12 3.4 ?!"),
        (6, duplicate_text),
        (6, duplicate_text),
        (6, generate_text("same id", 60)),
        (None, duplicate_text),
        (None, None),
        (-7, "a\x00b \U0001f600 İ ß z"),
        (2**62, generate_text("very long", LONG_TEXT_WORD_COUNT)),
    ]


def row_counts(df, columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns.split()).collect()))
