import struct

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quayside.llm.packing import assemble_sequences
from quayside.llm.queries import END_ID, TOKENIZER_FILE
from tests.helpers import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)


def test_pipeline_stages_transform_edge_case_rows(spark, tmp_path, tokenizer_dir):
    # The email address is synthetic.
    pii_text = f"{generate_text(80, 'letter')} ada@example.org"
    long_text = generate_text(3000, "long")
    rows = [
        *EDGE_CASE_ROWS,
        (20, pii_text, "en", "a"),
        (21, long_text),
        (22, f"{long_text} the"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "n_chars", F.length("text")
    )
    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = outputs[name] = spark.read.parquet(str(tmp_path / name))
    ids = {name: to_multiset(df.select("doc_id")) for name, df in outputs.items()}

    assert not ids["language_id"].keys() & {1, 2, 3, 4}
    assert ids["language_id"] - ids["near_dedup"] == to_multiset([5, 22])
    masked = pii_text.replace("ada@example.org", "[EMAIL]")
    assert ids["pii"] == ids["near_dedup"]
    assert (20, masked, len(masked)) in to_multiset(
        outputs["pii"].select("doc_id", "text", "n_chars")
    )
    assert ids["mixing"][21] == 2 and ids["mixing"] <= ids["pii"] + ids["pii"]
    assert (
        to_multiset(outputs["packing"].filter("piece = 0").select("doc_id"))
        == ids["mixing"]
    )

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")
    expected = (*tokenizer.encode(long_text, add_special_tokens=False).ids, END_ID)
    sequences = dict(
        assemble_sequences(outputs["packing"]).select("sequence_id", "ids").collect()
    )
    for piece in outputs["packing"].filter("doc_id = 21").collect():
        sequence = sequences[piece.sequence_id]
        actual = struct.unpack_from(f"<{piece.length}I", sequence, 4 * piece.offset)
        assert actual == expected[piece.start : piece.start + piece.length]


def test_pipeline_handles_empty_corpus(spark, no_docs, tmp_path, tokenizer_dir):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
