"""Small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "No break spaces \x1c are\x00 part of words",
    "ÀÉÎ İstanbul ΟΔΟΣ é ́ 😀 漢字",
    "x" * 50_000,
]
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score size taken copies count row place key digest content kept n_tokens ids spans bucket held_out toxic fold "
    "parent node shard draw word docs wanted"
).split()


def prose(n_words, seed, vocabulary=5_000):
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n_words))


def word(word_id):
    return "".join(
        "bcdfghklmn"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
    )


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def documents(spark, texts, sources=None, untidy=True):
    """A table of the texts, by id. An untidy one has clashing columns, its last row twice and a row without an id."""
    texts = texts if isinstance(texts, dict) else dict(enumerate(texts))
    rows = [
        {"doc_id": doc_id, "text": text, "source": (sources or {}).get(doc_id)}
        for doc_id, text in texts.items()
    ]
    if untidy and rows:
        rows += [rows[-1], {"text": "a row without an id"}]
    schema = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    schema |= dict.fromkeys(CONFLICTING_COLUMNS if untidy else [], pa.string())
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(schema))
    ).repartition(3)


def collect_by_doc_id(df):
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row.pop("doc_id"): row for row in rows}


def read_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
