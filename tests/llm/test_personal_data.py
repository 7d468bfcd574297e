"""Personal data against plain patterns, and identifiers that only their context gives away. All data is made up."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import personal_data


def digits(text):
    return [int(c) for c in text if c in "0123456789"]


def passes_luhn(text):
    doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits(text)[::-1])]
    return 13 <= len(doubled) <= 19 and sum(doubled) % 10 == 0


FORMS = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
         ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
         ("card", r"[0-9]([\x20-]?[0-9])+", passes_luhn), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15)]


def plain_search(text):
    return [(kind, *m.span()) for kind, form, right in FORMS for m in re.finditer(form, text) if right(m[0])]


@settings(max_examples=2000, deadline=None)
@given(st.text("a%@@..+-19 0(é", max_size=40) | st.lists(st.sampled_from(
    ["a@b.c", "%d@e.f-", "1.2.3.4", "256", ".", "4111 1111 1111 1111", "+1 (555) 010-9999", "-", " ", "é", "@"]), max_size=8).map("".join))
def test_known_forms(text):
    assert personal_data.known_forms(text) == plain_search(text)


def test_long_runs_take_no_longer_than_their_length():
    for run in ("1" * 300_000, "a" * 300_000, "a@" * 150_000, "1." * 150_000, "+1 " * 100_000):
        personal_data.known_forms(run)


def test_context_finds_identifiers_of_unknown_form(spark):
    pick = random.Random(4)
    rows = [(k, f"Hello, write to us at user{k}@mail.example, thanks.") for k in range(20)]
    rows += [(100 + k, f"Hello, write to us at user{k}(at)mail.example, thanks.") for k in range(3)]
    # The new identifiers have a context of their own, which leads on to one more.
    rows += [(200 + k, f"My handle is user{k}(at)mail.example today.") for k in range(3)] + [(210 + k, f"My handle is user{k}@mail.example today.") for k in range(9)]
    rows += [(250, "My handle is nobody77 today.")]
    rows += [(300 + k, f"It took {pick.randrange(10**6, 10**7)} steps in all.") for k in range(40)]
    rows += [(400, None), (401, ""), (None, "Hello, write to us at user1(at)mail.example, thanks."), (100, rows[20][1])]
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, spans int")
    got = personal_data.personal_data(table).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    found = {(r.doc_id, texts[r.doc_id][s.start:s.end]) for r in got for s in r.found}
    assert found == {(i, f"user{k}(at)mail.example") for k in range(3) for i in (100 + k, 200 + k)} | {(None, "user1(at)mail.example"), (250, "nobody77")}
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in got} == {i: plain_search(t or "") for i, t in rows}


def test_no_documents(spark):
    assert personal_data.personal_data(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
