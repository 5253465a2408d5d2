"""Small test corpora. All texts, pages and benchmark items are synthetic."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "A a",
    "trailing ",
    "  two  spaces   three ",
    "line\nbreaks\r\n\nand\ttabs",
    "É é İ ΟΔΟΣ ß ﬁ e\u0301 \u0301x",
    "no\xa0break \u2003 wide\u3000 \u2028 \x85 spaces",
    "😀 日本語のテキスト 😀",
    "nul\x00inside \x00",
    "<s> </s> <unk> <|endoftext|> a<|startoftext|>b <0x0A>",
    "marks ▁ a▁ b ▁c",
    "it's they 're 12345 1,5",
]


def tokenizer_path(name):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def generate_prose(rng, n_words):
    """Generate text from random words, with up to 12 words per sentence and 3 sentences per line."""
    words = [
        "".join(rng.choices("aeioutnrslé", k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark, texts):
    return make_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def write_corpus(output_dir, texts, benchmark_items=(), pages=()):
    """Write the ``documents``, ``benchmark`` and ``pages`` Parquet tables and return the directory path."""

    def write(table_name, id_column, **columns):
        arrays = {
            column_name: pa.array(values, pa.string())
            for column_name, values in columns.items()
        }
        ids = pa.array(range(len(next(iter(arrays.values())))), pa.int64())
        table = pa.table({id_column: ids, **arrays})
        if table_name == "documents":
            lengths = [None if text is None else len(text) for text in texts]
            table = table.append_column("n_chars", pa.array(lengths, pa.int64()))
        pq.write_table(table, output_dir / f"{table_name}.parquet")

    sources = [[None, "hot", "hot", f"s{i % 7}"][i % 4] for i in range(len(texts))]
    write("documents", "doc_id", text=texts, lang=[None] * len(texts), source=sources)
    write("benchmark", "item_id", text=benchmark_items)
    write(
        "pages",
        "page_id",
        url=[f"http://a.example/{i}" for i in range(len(pages))],
        html=pages,
    )
    return str(output_dir)


def write_edge_case_corpus(output_dir):
    rng = random.Random(1)
    benchmark_items = [
        generate_prose(rng, 30),
        generate_prose(rng, 14),
        "Two words",
        None,
        "",
        "?!",
    ]
    base_text = generate_prose(rng, 200)
    page = "é" * 500
    texts = [
        *EDGE_CASE_TEXTS,
        *[base_text] * 3,
        *[apply_random_edits(rng, base_text, n) for n in range(1, 12)],
        *[
            f"{generate_prose(rng, n)} {benchmark_items[n % 3]}"
            for n in (0, 1, 38, 300, 900)
        ],
        "again and " * 200,
        generate_prose(rng, 8000),
    ]
    return write_corpus(
        output_dir,
        texts,
        benchmark_items,
        [page, page[1:], page, page[1:], page, *EDGE_CASE_TEXTS],
    )
