"""Small test corpora. All texts, hosts and labels are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tenderloom.llm.tables import SCHEMAS
from tests.support import make_arrow_table, frame

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n",
    "one",
    "  Two  spaces,\ttabs\r\nand a trailing break\n",
    "ÀÉÎ İstanbul ǅ ß Straße ΣΟΦΌΣ Kelvin\u212a",
    "no\u00a0break\u2028line\u0085next\x1cfile\u3000wide",
    "emoji 👩‍👩‍👧 𝒳 日本語のテキスト ▁marked\0nul",
    "e\u0301 \u0301\u0301 123 4.5 #$%&|<>*",
    "<s> </s> <unk> <0x41>",
    "x" * 300,
]


def prose(
    seed,
    words=80,
    syllables=("ka", "lo", "mi", "ren", "tu", "sa", "vel", "do", "ni", "por"),
):
    """Generate seeded random text with twelve words per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]) + "." for start in range(0, words, 12)
    )


def make_docs_df(spark, texts):
    """Build a documents DataFrame from the texts, with sequential ids starting at 0."""
    return frame(spark, list(enumerate(texts)), DOCS_SCHEMA)


def collect_in_id_order(df, *columns):
    """Collect one column as values or several as tuples, sorted by `page_id` if present, else by the first column."""
    sort_key = "page_id" if "page_id" in df.columns else df.columns[0]
    rows = sorted(df.select(sort_key, *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def write_corpus_tables(data_dir, **tables):
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def write_edge_case_corpus(data_dir):
    """Write a corpus with nulls in every nullable column, duplicates, shared lines and benchmark contamination."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed) for seed in range(20)),
        *[prose(3)] * 12,
        prose(4).upper(),
        prose(50, 20_000),
    ]
    texts += [
        f"{prose(seed, 60)}\n  Shared Footer Line \n{prose(99, 14)}"
        for seed in range(30, 45)
    ]
    urls = [
        None,
        "",
        "no scheme",
        "HTTP://A.Example.ORG/es/1?x#y",
        "https://shop.example.com/de/",
        "ftp://b.net",
    ]
    return write_corpus_tables(
        data_dir,
        documents=[
            (n - 3, text, ("aa", "bb", None)[n % 3], None, len(text or ""))
            for n, text in enumerate(texts)
        ],
        pages=[(100 - n, urls[n % len(urls)], text) for n, text in enumerate(texts)],
        benchmark=[
            (10, prose(99, 14)),
            (9, prose(99, 14)),
            (2, "TWO spaces"),
            (3, None),
            (4, "?!"),
            (5, prose(7)),
        ],
        labels=[
            (n, (1, 1, 0, None)[n % 4], (0, 1, None)[n % 3]) for n in range(-3, 70)
        ],
    )
