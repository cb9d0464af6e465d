"""Small test corpora. All texts, names, numbers and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Extra columns whose names collide with the operators' own columns or need quoting.
CLASHING_COLUMNS = "score size count key value rank length start text_ a.b _row _unit _plan _entry _fields _salt _range".split()

_VOCABULARY = [
    stem + suffix
    for stem in "ba de fi go hu ka le mi no pu ré".split()
    for suffix in ("", "n", "lo", "st")
]
_VOCABULARY += [first + second for first in _VOCABULARY for second in _VOCABULARY[:20]]


def make_prose(seed: int, n_words: int) -> str:
    """Generate text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    return "".join(
        rng.choice(_VOCABULARY) + separator for separator in separators
    ).strip()


def make_junk_text(seed: int, n_words: int) -> str:
    """Generate low-quality text with excessive symbols, uppercase or repetition."""
    words = make_prose(seed, n_words).split()
    return [
        " ### ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:3] * (n_words // 3)),
    ][seed % 3]


def odd_documents() -> list[tuple]:
    """Build rows covering nulls in every column, blank and very long texts, ties, duplicate rows and duplicate ids."""
    texts = [None, "", " \t\r\n\x0b\x0c", "one", "Two Words", "a b c", "A  B\nC"]
    texts += ["É\u00a0é 漢字 🎬\u2028x", "\ufeffx\x00y"]
    texts += [
        "<|endoftext|> it's ~ done",
        "x" * 9000,
        "la " * 3000,
        make_prose(1, 12_000),
    ]
    texts += ["same line\n" * 30 + make_prose(2, 40)]
    texts += [
        f"🎬 {make_prose(3, 30)} ann.lee@mail.example.org, 192.0.2.7 or +1 (202) 555-0143 {make_prose(4, 30)}"
    ]
    texts += [
        make_prose(5, 900),
        make_prose(5, 900) + " more",
        make_prose(5, 900).replace("ba", "BA"),
    ]
    texts += [make_junk_text(seed, 90) for seed in range(30)] + [
        make_prose(seed, 20 + 3 * seed) for seed in range(10, 110)
    ]
    sources = ["hot", "b", "hot", None, "é", "Z", "hot", "", "c"]
    rows = [
        (3 * i - 20, text, ["en", "de", None][i % 3], sources[i % 9])
        for i, text in enumerate(texts)
    ]
    rows += [
        (None, make_prose(6, 50), None, None),
        (None, None, None, None),
        (2**63 - 1, make_prose(7, 50), "en", "hot"),
    ]
    rows += [
        (-(2**63), "", "en", "silent"),
        (rows[60][0], make_prose(8, 50), "en", "b"),
        rows[70],
        rows[70],
        rows[1],
    ]
    random.Random(0).shuffle(rows)
    return rows


def write_corpus(output_dir: Path, rows: list[tuple]) -> str:
    """Write the documents, including ``CLASHING_COLUMNS``, and their quality labels as Parquet."""
    ids, texts, langs, sources = zip(*rows) if rows else [[]] * 4
    columns = {"doc_id": pa.array(ids, pa.int64())}
    for name, values in {"text": texts, "lang": langs, "source": sources}.items():
        columns[name] = pa.array(values, pa.string())
    columns["n_chars"] = pa.array(
        [None if text is None else len(text) for text in texts], pa.int64()
    )
    columns |= dict.fromkeys(
        CLASHING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
    )
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")

    junk_texts = {make_junk_text(seed, 90) for seed in range(30)}
    quality = pa.array(
        [int(text not in junk_texts) if text else None for text in texts], pa.int32()
    )
    pq.write_table(
        pa.table({"doc_id": columns["doc_id"], "quality": quality}),
        output_dir / "labels.parquet",
    )
    return str(output_dir)
