"""All credentials in these tests are made up."""

import random
import re

from equicat.llm import secrets

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
r = random.Random(3)


def hexes(n, letters="0123456789abcdef"):
    return "".join(r.choice(letters) for _ in range(n))


def plain_spans(text):
    found = [("assign", *m.span()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24])


ODD = [
    "", "no secrets here", "password:token:abcdefgh", "TOKEN = 'abc'", "api-key=1 apikey='a=b/c+d_e.f'",
    f"x{hexes(30)}g AKIA{'Q7' * 9} AKIAAKIA{'Z' * 9}", "paſword=abcdefgh toKen=abcdefgh", f"é漢 secret=\"{hexes(8)}\"" * 3,
]


def test_rules_equal_plain_search():
    mixed = ["".join(r.choice(["token", "=", ":", " ", "AKIA", "Z9", "abc", '"', hexes(13), "é"]) for _ in range(60)) for _ in range(200)]
    for text in ODD + mixed:
        assert sorted(s[:3] for s in secrets.rule_spans(text)) == plain_spans(text)


def test_automaton_generalizes_a_format():
    values = ["AKIA" + hexes(16, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(300)]
    automaton = secrets.infer_automaton(values)
    assert len(automaton.steps) < 20
    unseen = "AKIA" + hexes(16, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    assert automaton.likelihood(unseen) / 21 > automaton.least - 0.5
    assert automaton.likelihood("internationalization") < automaton.likelihood(unseen) - 50


def test_learned_format_finds_what_rules_miss(spark):
    words = ["internationalizations", "misunderstandings", "4532015112830366", "mail7.example.com", "disproportionately"]
    parts = ["inter", "national", "mis", "under", "standing", "dis", "propor", "tion", "ately", "or", "ness", "ful"]
    rows = [
        (i, f'token = "{hexes(40)}" {r.choice(words)} {"".join(r.choices(parts, k=5))} text', "x") for i in range(300)
    ]
    short = hexes(20)  # too short for the hex rule
    rows += [(900, f"see {short} there", "x"), (901, None, "x"), (902, "", "x"), (903, "all " + " ".join(words), "x"), (903, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    formats = secrets.learn_formats(docs)
    found = secrets.find_secrets(docs, formats).collect()
    assert len(found) == len(rows)
    by_id = {x["doc_id"]: [tuple(s) for s in x["secrets"]] for x in found}
    assert by_id[900] == [("format", 4, 24)]
    assert by_id[901] == by_id[902] == by_id[903] == []
    assert [s[0] for s in by_id[0]] == ["assign", "hex"]
    clean = {x["doc_id"]: x["text"] for x in secrets.redact_secrets(docs, formats).collect()}
    assert clean[900] == "see [SECRET] there" and clean[901] is None and clean[902] == ""
    assert clean[0].startswith('[SECRET]" ')


def test_texts_are_redacted_in_small_batches(spark, capsys):
    docs = spark.createDataFrame([(1, "nothing to find")], "doc_id long, text string")
    secrets.redact_secrets(docs, secrets.learn_formats(docs)).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_no_credentials_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "nothing to find")], "doc_id long, text string")
    for d in (docs, docs.where("false")):
        formats = secrets.learn_formats(d)
        assert formats.automata == {}
        assert [list(x["secrets"]) for x in secrets.find_secrets(d, formats).collect()] == [[]] * d.count()


def test_short_and_long_credentials_outside_assignments(spark):
    parts = ["inter", "nation", "mis", "under", "stand", "dis", "tion", "ately", "or", "ness", "ful", "ing"]
    prose = lambda: " ".join("".join(r.choices(parts, k=r.randint(1, 4))) for _ in range(30))
    key = lambda n: hexes(n, "ABCDEFGHJKLMNPQRSTUVWXYZ23456789")
    rows = [(i, f"{prose()} password = {key(8)} {prose()}") for i in range(400)]
    rows += [(900, f"it was {key(8)} then"), (901, prose()), (902, f"token={key(5000)}"), (903, "see " + key(5000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    formats = secrets.learn_formats(docs)
    assert formats.shortest == 8
    found = {x["doc_id"]: [tuple(s) for s in x["secrets"]] for x in secrets.find_secrets(docs, formats).collect()}
    assert found[900] == [("format", 7, 15)] and found[901] == []
    assert found[902] == [("assign", 0, 5006)] and found[903] == [("format", 4, 5004)]
    assert all(len(found[i]) == 1 for i in range(400))
