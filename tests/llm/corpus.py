"""Small test corpora. All texts, including the edge cases, are synthetic."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "en": ("th", "ing", "er", "and", "wh", "ly", "ou", "ea"),
    "de": ("sch", "ung", "ein", "ch", "ü", "keit", "ver", "er"),
    "nl": ("sch", "ij", "oo", "aa", "heid", "van", "ver", "er"),
    "fr": ("eau", "é", "oi", "que", "ment", "ai", "elle", "ou"),
    "es": ("ción", "os", "ñ", "que", "mente", "ado", "ll", "as"),
    "ru": ("ст", "ов", "ый", "ени", "про", "ка", "ть", "ая"),
}

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_COLUMNS = (
    *(
        "key",
        "fact",
        "share",
        "salt",
        "row",
        "count",
        "fields",
        "hits",
        "hits_key",
        "more_hits",
        "stays",
        "stays_key",
    ),
    *(
        "prediction",
        "dropped_lines",
        "dropped_lines_key",
        "record",
        "bucket",
        "shard",
        "slot",
        "fingerprint",
        "first",
    ),
    *(
        "score",
        "held_out",
        "lang_pred",
        "n_words",
        "n_lines",
        "votes",
        "kept",
        "ids",
        "start",
        "length",
        "offset",
    ),
    *(
        "license_matches",
        "contaminated",
        "payload",
        "digest",
        "original",
        "path",
        "captured_at",
        "hash",
        "a.b",
    ),
    *(
        "address",
        "sender",
        "groups",
        "links",
        "pair",
        "near",
        "far",
        "n_best",
        "whitened",
        "deviation",
        "place",
    ),
)

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}


def generate_prose(seed, n_words, lang="en"):
    """Generate deterministic text from synthetic words, with three sentences per line."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 3)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def document(doc_id, text, lang="en"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": "web",
        "n_chars": text and len(text) or 0,
    }


def make_edge_case_documents():
    """Return documents covering nulls, empty and very long texts, unusual whitespace, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "two WORDS",
        "12 345 !!!",
        "Ünïcode İstanbul ΣΟΦΟΣ ǅ 😀 no\xa0break\N{EM SPACE}em \x1cfile\x85next \x00 nul",
        "\n\n  padded line of text \r\n\nPADDED LINE OF TEXT\n",
        "x" * 30_000,
        generate_prose("long", 40_000),
        "again " * 2_000,
    ]
    duplicate_doc = document(-5, generate_prose("repeated", 60))
    return [
        *(document(9_000 + i, text) for i, text in enumerate(texts)),
        duplicate_doc,
        duplicate_doc,
        document(-5, generate_prose("same id", 60)),
        document(None, generate_prose("no id", 60)),
        document(2**63 - 1, generate_prose("no language", 60), lang=None),
        dict.fromkeys(duplicate_doc),
    ]


def table(name, rows, clashing=False):
    arrow_table = pa.Table.from_pylist(list(rows), SCHEMAS[name])
    for column in CLASHING_COLUMNS if clashing else ():
        arrow_table = arrow_table.append_column(
            column, pa.array(["mine"] * len(arrow_table), pa.string())
        )
    return arrow_table


def make_df(spark, rows, name="documents", clashing=False):
    return spark.createDataFrame(table(name, rows, clashing))


def write_corpus(folder, parts=3, **tables):
    """Write each table as ``parts`` Parquet files, with extra columns to test name collisions."""
    for name in SCHEMAS:
        rows = list(tables.get(name, []))
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(parts):
            pq.write_table(
                table(name, rows[part::parts], clashing=True),
                table_dir / f"{part}.parquet",
            )
    return str(folder)


def run_sql(data_dir, query):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(query).to_arrow_table()


def count_row_values(rows, *columns):
    """Count each combination of values in ``columns``, for a DataFrame or a list of dicts."""
    rows = (
        rows if isinstance(rows, list) else rows.select(*columns).toArrow().to_pylist()
    )
    return Counter(tuple(row[column] for column in columns) for row in rows)


def lower_ascii(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
