import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.personal_data import KINDS, find_disguised, find_personal_data, find_plain, personal_data_report, personal_spans

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def by_patterns(text):
    """Open spans by the plain patterns, one after another."""
    def digits(match):
        return [int(d) for d in match[0] if d in "0123456789"]

    def luhn(own):
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(own))) % 10 == 0

    return {
        "email": [m.span() for m in re.finditer(EMAIL, text)],
        "ip": [m.span() for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in re.finditer(CARD, text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))],
        "phone": [m.span() for m in re.finditer(PHONE, text) if 9 <= len(digits(m)) <= 15],
    }


# The names and numbers in these tests are made up.
PIECES = ["a@b.c", "ana.b", "@", "x-1", ".", "..", " ", "_", "1.2.3.4", "0255", "300", "4111 1111 1111 1111", "4111-1111", "1", "77",
          "+1 (555) 010-", "+", "-", "(", ")", "é", "١", "\n", "5500005555555559", "@host.example", "%"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_open_spans_equal_the_patterns(text):
    assert find_plain(text) == by_patterns(text)


def shown(text):
    return [(kind, text[start:end]) for kind, start, end, disguised in personal_spans(text) if disguised]


def test_disguises_are_mapped_back():
    cases = {
        "write to ana (at) mail [dot] example [dot] org today": ("email", "ana (at) mail [dot] example [dot] org"),
        "or ana dot b at mail dot org.": ("email", "ana dot b at mail dot org"),
        "ana at mail [dot] org": ("email", "ana at mail [dot] org"),
        "ana@mail dot org, please": ("email", "ana@mail dot org"),
        "écrire à ana arobase courrier point fr !": ("email", "ana arobase courrier point fr"),
        "k\u200bim@ma\u200bil.org!": ("email", "k\u200bim@ma\u200bil.org"),
        "«аnа@mаil.org»": ("email", "аnа@mаil.org"),  # Cyrillic а
        "host one nine two dot one six eight dot one dot seven is up": ("ip", "one nine two dot one six eight dot one dot seven"),
        "host 10[.]0[.]0[.]7 is up": ("ip", "10[.]0[.]0[.]7"),
        "card ４１１１ １１１１ １１１１ １１１１ ok": ("card", "４１１１ １１１１ １１１１ １１１１"),
        "card four one one one 1111 1111 1111 ok": ("card", "four one one one 1111 1111 1111"),
        "call plus four nine three zero five five five zero one zero now": (
            "phone", "plus four nine three zero five five five zero one zero"),
        "ruf plus vier neun drei null fünf fünf fünf null eins an": ("phone", "plus vier neun drei null fünf fünf fünf null eins"),
    }
    for text, found in cases.items():
        assert shown(text) == [found], text


def test_plain_prose_is_left_alone():
    for text in ("Look at example.com or meet at noon. Then rest.", "one two three four steps, at last", "a polka dot dress at home",
                 "Un point à la ligne, six ou sept fois.", "почта@пример.рф", "version 1.2.3 at 10 [or 11]", "x² + 4 = 8", ""):
        assert personal_spans(text) == [], text


def test_open_spans_stay():
    text = "ana@mail.org dot uk, 10.0.0.7 dot one, 4111 1111 1111 1111"
    spans = personal_spans(text)
    assert [(k, text[a:b]) for k, a, b, hidden in spans if not hidden] == [
        ("email", "ana@mail.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111")]
    assert all(not hidden for *_, hidden in spans)


@given(st.text(alphabet="a1@. (at)dot\u200bон[]", max_size=60))
def test_spans_lie_in_the_text(text):
    for kind, start, end, _ in personal_spans(text):
        assert kind in KINDS and 0 <= start < end <= len(text)


def test_very_long_texts_take_little_time():
    start = time.monotonic()
    for piece in ("a", "1", "1.", " ", "a@", "+1", "one ", "(", " dot", "1 "):
        text = piece * (1_000_000 // len(piece))
        find_plain(text), find_disguised(text)
    assert time.monotonic() - start < 60


def test_report_with_odd_rows(spark):
    rows = [(1, "é a@b.example and 10.0.0.1"), (2, None), (3, ""), (4, "a (at) b (dot) org"), (4, "a (at) b (dot) org")]
    df = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, personal_data string")
    got = [tuple(r) for r in personal_data_report(df).orderBy("doc_id").collect()]
    nothing = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert got[0][:5] == (1, 1, 1, 0, 0) and got[0][6:] == ("email:2:13,ip:18:26", 0)
    assert got[1:3] == [(2, 0, 0, 0, 0, nothing, "", 0), (3, 0, 0, 0, 0, nothing, "", 0)]
    assert got[3:] == [(4, 0, 0, 0, 0, nothing, "email:0:18", 1)] * 2
    assert find_personal_data(df.where("false")).count() == 0
