import numpy as np

from panelcast.llm import fingerprints as fp

TEXT = "\n".join(f"Paragraph {i} has words number {i * 7} and {i * 13} and some more of them." for i in range(40))


def test_equal_and_edited_texts():
    lines = TEXT.split("\n")
    edited = "\n".join([*lines[:9], "An inserted line.", *lines[9:20], lines[20].upper(), *lines[21:]])
    a, b, c, again = fp.fingerprint_texts([t.encode() for t in (TEXT, edited, "Nothing alike here.", TEXT)])
    assert a == again and a == fp.fingerprint_texts([TEXT.encode()])[0]
    assert fp.likeness(a, again) == 1 and 0.9 < fp.likeness(a, b) < 1 and fp.likeness(a, c) == 0
    assert fp.edited_paragraphs(a, b) == [20] and fp.edited_paragraphs(b, a) == [9, 21]


def test_text_without_spaces():
    """Random Japanese letters, made up for the test."""
    letters = "".join(chr(0x3042 + i) for i in np.random.default_rng(2).integers(0, 80, 500))
    edited, inserted = letters[:375] + letters[:125], letters[:100] + "あ" + letters[100:]
    own, *others = fp.fingerprint_texts([t.encode() for t in (letters, edited, inserted, letters[::-1])])
    near_edited, near_inserted, near_other = (fp.likeness(own, other) for other in others)
    assert 0.6 < near_edited < 0.9 and 0.9 < near_inserted < 1 and near_other < 0.1


def test_every_byte_counts():
    texts = ["", " ", "\n", "a", "a ", "a\n", " a", "a  b", "a b", "b a", "ab", "é"]
    prints = fp.fingerprint_texts([t.encode() for t in texts])
    assert len({p.partition("-")[0] for p in prints}) == len(texts)


def test_columns(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "long " * 50_000, "x"), (None, "a", None)],
                                 "doc_id long, text string, print string")
    got = rows.select("doc_id", fp.fingerprint("text").alias("own")).select(
        "doc_id", "own", fp.fingerprint_likeness("own", "own").alias("same")).collect()
    assert got[0]["own"] == got[1]["own"] and {r["same"] for r in got} == {1.0}
    assert rows.limit(0).select(fp.fingerprint("text")).count() == 0
