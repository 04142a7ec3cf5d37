"""Deobfuscation tests. The insults and their obfuscated spellings are synthetic test data."""

import pytest

from quayside.llm.deobfuscation import train_deobfuscator
from tests.llm.corpora import documents, generate_text

INSULTS = ["idiot", "scum", "ass"]


@pytest.fixture(scope="module")
def decoder(spark):
    texts = [
        f"{generate_text(60, n)} it is to a {INSULTS[n % 3] * (n < 60)}"
        for n in range(400)
    ]
    return train_deobfuscator(documents(spark, enumerate(texts)))


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("i. d. i. o. t", "idiot"),
        ("s - c - u - m", "scum"),
        ("i  d  1 o  t", "idiot"),
        (" ... ---- ... ".join("scum"), "scum"),
        ("@$$", "ass"),
        ("455", "ass"),
    ],
)
def test_restores_spaced_out_and_leetspeak_words(decoder, written, meant):
    assert decoder.restore(written) == meant
    assert (
        decoder.restore(f"  the --  and {written}.  the")
        == f"  the --  and {meant}.  the"
    )


def test_ordinary_numbers_are_unchanged(decoder):
    text = "15 the 70 and 4 the $5 and 1000 the 2024, 3.14, 1 - 2 - 3, 10.0.0.17, 555-0100, 1 + 1"
    assert decoder.restore(text) == text
