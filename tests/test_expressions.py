"""Worked cases for the column expressions; all inputs are made up for the
tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from equicat.functions.ndc import normalize_ndc
from equicat.functions.numbers import round_hundredths, strength_text
from equicat.functions.text import title_case, trim_ws
from equicat.operators.codes import code_from_digest, equivalence_code
from equicat.operators.dosage import dosage_class, resolve_form
from equicat.operators.packaging import pack_levels, package_unit_count, with_unit_dose


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_ndc_layouts(spark):
    cases = {
        "1234-5678-90": "01234-5678-90",
        "12345-678-90": "12345-0678-90",
        "12345-6789-1": "12345-6789-01",
        "12345678901": "12345-6789-01",
        "012345678901": "12345-6789-01",
        "12345-6789-01": "12345-6789-01",
        "1234567890": "12345-6789-0",
        " 77200-337-34 ": "77200-0337-34",
    }
    got = one_col(spark, list(cases), normalize_ndc)
    assert got == list(cases.values())


def test_normalize_ndc_is_idempotent_on_valid_input(spark):
    vals = ["12345-6789-01", "00001-0002-03"]
    once = one_col(spark, vals, normalize_ndc)
    assert once == vals


def test_trim_removes_no_break_spaces(spark):
    assert one_col(spark, [" J1234\t", " ", None], trim_ws) == ["J1234", "", None]


def test_title_case_starts_after_any_non_letter(spark):
    assert one_col(spark, ["AUTO-INJECTOR", "VIAL", "2ML vial", None], title_case) == [
        "Auto-Injector",
        "Vial",
        "2Ml Vial",
        None,
    ]


def _python_nine(n: float) -> float:
    # independent restatement of the nine rule on the printed value
    s = str(n)
    i = s.rfind("9")
    if i <= 0:
        return n
    head, tail = s[: i + 1], s[i + 1 :]
    if tail and float(tail) != 0:
        return n
    dot = head.find(".")
    if dot == -1:
        return float(str(round(float(head) / 10) * 10) + tail)
    return float(str(round(float(head), len(head) - dot - 2)))


def test_strength_rounding_matches_exact_binary_rounding(spark):
    rnd = random.Random(5)
    vals = [rnd.uniform(0, 1000) for _ in range(3000)] + [rnd.randint(0, 5000) / 1000 for _ in range(3000)]
    vals += [0.025, 0.175, 0.125, 4.99, 190.0, 0.9, 9.0, 90.0, 1.95, 1490.0, 0.088, 0.0]
    got = one_col(spark, vals, strength_text, "double")
    expected = [str(_python_nine(round(v, 2))) for v in vals]
    assert got == expected


def test_round_hundredths_examples(spark):
    assert one_col(spark, [0.025, 0.175, 0.125, None], round_hundredths, "double") == [3, 17, 12, None]


def test_package_unit_dose_and_count(spark):
    descs = [
        "10 VIAL in 1 CARTON (1-1-1) / 2 mL in 1 VIAL, SINGLE-DOSE",
        "3 BLISTER PACK in 1 CARTON / 10 TABLET in 1 BLISTER PACK",
        "100 TABLET, FILM COATED in 1 BOTTLE",
        ".5 mL in 1 SYRINGE",
        "2 TRAY in 1 CASE / 5 VIAL in 1 BOX",
        "1 KIT in 1 CARTON * 5 mL in 1 AMPULE",
        "BULK",
        None,
    ]
    df = spark.createDataFrame([(d,) for d in descs], "d string")
    rows = with_unit_dose(df, "d").withColumn("n", package_unit_count(pack_levels("d"))).collect()
    got = [(r.amount, r.unit, r.container, r.n) for r in rows]
    assert got == [
        (2.0, "mL", "VIAL", 10),
        (None, None, "TABLET", 30),
        (None, None, "TABLET", 100),
        (0.5, "mL", "SYRINGE", 1),
        (None, None, "VIAL", 2),
        (5.0, "mL", "AMPULE", 1),
        (None, None, None, 1),
        (None, None, None, 1),
    ]


def test_equivalence_codes_match_digest(spark):
    keys = ["", "10001INJECTABLE4.0", "10001INJECTABLE4.0SYRINGE", "20002ORAL500.0", "GAMMAZOLECREAM300.0"]
    got = one_col(spark, keys, equivalence_code)
    alphabet = "0123456789abcdefghjkmnpqrstvwxyz"

    def encode(k):
        n = int(hashlib.shake_256(k.encode()).hexdigest(5), 16)
        out = ""
        while n:
            out = alphabet[n % 32] + out
            n //= 32
        return (out or "0")[:7]

    assert got == [encode(k) for k in keys]
    assert got[1] == "8htv5e7"


def test_code_encoder_edges(spark):
    assert one_col(spark, ["0000000000", "0000000020", "ffffffffff"], code_from_digest) == ["0", "10", "zzzzzzz"]


def test_dosage_class_rules(spark):
    rows = [
        ("TABLET", "ORAL", "TABLET", "TABLET"),
        ("SOLUTION", "INTRAVENOUS", "VIAL", "INJECTABLE"),
        ("INJECTION", "ORAL", None, "INJECTABLE"),
        ("AEROSOL", "RESPIRATORY (INHALATION)", None, "INHALANT"),
        ("SOLUTION", "AURICULAR (OTIC)", None, "OTIC"),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "f string, r string, c string, e string")
    assert [tuple(r) for r in df.select(dosage_class("f", "r", "c"), "e").collect()] == [(e, e) for *_, e in rows]


def test_resolve_form(spark):
    df = spark.createDataFrame(
        [("Injection", "AUTO-INJECTOR"), (None, "VIAL"), ("Oral Tablet", "BOTTLE"), (None, None)], "d string, c string"
    )
    assert [r[0] for r in df.select(resolve_form("d", "c")).collect()] == ["Auto-Injector", "Vial", "Oral Tablet", None]


def test_package_levels_read_numbers_and_texts(spark):
    cases = {
        "3 BLISTER PACK in 1 CARTON (x) / 10 TABLET in 1 BLISTER PACK": [("3", "BLISTER PACK", "1", "CARTON"), ("10", "TABLET", "1", "BLISTER PACK")],
        "2.5 mL in 1 VIAL * 1 TRAY in12BOX": [("2.5", "mL", "1", "VIAL * 1 TRAY in12BOX"[:4])],
        "TRAY in 1 BOX / 5 KIT of 2 / 4 PINS in 1 TIN": [("4", "PINS", "1", "TIN")],
        "6 (a in 1 b) VIAL in 10 TRAY (": [("6", "VIAL", "10", "TRAY")],
    }
    cases["2.5 mL in 1 VIAL * 1 TRAY in12BOX"].append(("1", "TRAY", "12", "BOX"))
    df = spark.createDataFrame([(d,) for d in cases], "d string")
    got = {r.d: [tuple(x) for x in r.lv] for r in df.select("d", pack_levels("d").alias("lv")).collect()}
    assert got == cases


def test_numbers_print_without_java_exponents(spark):
    from equicat.functions.numbers import number_text

    vals = [5.0, 1e7, 12345678.25, 5e-4, 1.5e-4, 5e-5, 1.25e-10, 0.0, -2.0, 9.9e15, 1e16, None]
    wanted = ["5.0", "10000000.0", "12345678.25", "0.0005", "0.00015", "5e-05", "1.25e-10", "0.0", "-2.0", "9900000000000000.0", None, None]
    assert one_col(spark, vals, number_text, "double") == wanted


def test_equivalence_key_parts_and_specifiers(spark):
    from equicat.operators.codes import SPECIFIER_BRANDS, SPECIFIER_CONTAINERS, SPECIFIER_FORMS, equivalence_key

    container, form, brand = (list(x)[0] for x in (SPECIFIER_CONTAINERS, SPECIFIER_FORMS, SPECIFIER_BRANDS))
    cases = [
        (("10001", "S", "ORAL", "5.0", "BOTTLE", "Tablet", "Brand"), "10001ORAL5.0"),
        ((None, "SUBSTANCE", "ORAL", "5.0", None, None, None), "SUBSTANCEORAL5.0"),
        ((None, None, None, None, None, None, None), "nannannan"),
        (("1", "S", "R", "2.0", container, "Tablet", "x"), f"1R2.0{container}"),
        (("1", "S", "R", "2.0", None, form, None), f"1R2.0{form}"),
        (("1", "S", "R", "2.0", None, None, brand.upper()), f"1R2.0{brand}"),
    ]
    df = spark.createDataFrame([c for c, _ in cases], "a string, b string, c string, d string, e string, f string, g string")
    assert [r[0] for r in df.select(equivalence_key(*df.columns)).collect()] == [k for _, k in cases]


def _plain_unit_dose(text):
    """The innermost level by Python's matching, part by part."""
    if text is None:
        return (None,) * 4
    level = text.replace("*", "/").rsplit("/", 1)[-1]
    m = re.search(r"((?:[0-9]*[.])?[0-9]+)\s*([^0-9\s()][^()]*?)\s*in\s*([0-9]+)\s*([^0-9\s()][^(]*)", level, re.ASCII)
    if not m:
        return (None,) * 4
    number, unit, count, container = (p.strip() for p in m.groups())
    if unit in ("g", "h", "L", "mg", "mL"):
        return float(number), unit, count, container.split(",")[0]
    return None, None, number, unit.split(",")[0]


def test_unit_dose_of_random_descriptions(spark):
    """No text stops the job, and each is read like the plain version does."""
    r = random.Random(2)
    parts = ["2", "2.5", ".5", "30", "mL", "g", "TABLET", "VIAL, GLASS", "in", " in ", " ", "(", ")", "/", " / ", "*", ".", ",", "inch", "mg"]
    texts = [None, "", "2.5 in 30 VIAL", "in", "1 in 1 in 1 in"] + ["".join(r.choices(parts, k=r.randint(1, 12))) for _ in range(20_000)]
    rows = with_unit_dose(spark.createDataFrame([(t,) for t in texts], "d string"), "d").collect()
    wrong = [(x["d"], tuple(x[1:]), _plain_unit_dose(x["d"])) for x in rows if tuple(x[1:]) != _plain_unit_dose(x["d"])]
    assert not wrong, wrong[:5]
