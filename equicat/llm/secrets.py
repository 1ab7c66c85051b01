"""Find credentials in texts by rules and by learned formats.

Three rules find assignments such as ``token = "..."``, access key ids and long hex
strings. The values they find are labelled credentials: for each rule, their prefix
tree is merged into a probabilistic automaton, state by state, as long as the states'
outgoing frequencies are statistically compatible. Every other run of credential
characters that is at least as long as the shortest of them is then scored by all automata. It is a secret, too, when some
automaton finds it much likelier than a model of ordinary runs does, and about as
likely, per character, as the labelled credentials themselves.

The automata are fitted on a bounded number of values per rule, drawn by hash from
all documents; they and the model of ordinary runs are small and go to every task.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equicat.session import stage

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
RUN = r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{%d,}"
ASSIGNED_CHARS = 6
RUN_CHARS = 16  # runs from here on are scored even where all labelled credentials are longer
KINDS = ["assign", "access", "hex", "format"]
SPANS = "array<struct<kind:string,start:int,end:int>>"
FITTED_VALUES = 1000
FITTED_CHARS = 256
SLICE_ROWS = 256
ODDS = 10.0
SLACK = 0.25  # per character; less than one character that the format lacks costs
JUDGED_RUNS = 200_000
UNSEEN = math.log(1e-4)


def rule_spans(text: str) -> list[tuple[str, int, int, str]]:
    """What the three rules find: kind, start, end and the credential itself."""
    found = [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]


def other_runs(text: str, spans: list[tuple[str, int, int, str]], least: int) -> Iterator[tuple[int, int, str]]:
    """Runs of ``least`` or more credential characters that touch no rule's span."""
    taken = sorted((a, b) for _, a, b, _ in spans)
    i, reach = 0, 0
    for m in re.finditer(RUN % least, text):
        while i < len(taken) and taken[i][0] < m.end():
            reach, i = max(reach, taken[i][1]), i + 1
        if reach <= m.start():
            yield *m.span(), m[0]


@dataclass
class Automaton:
    """States with counted transitions; ``steps[s][c]`` is the next state."""

    steps: list[dict[str, int]] = field(default_factory=lambda: [{}])
    uses: list[Counter] = field(default_factory=lambda: [Counter()])  # by character; "" counts the ends
    least: float = 0.0

    def add(self, value: str) -> None:
        at = 0
        for c in value:
            self.uses[at][c] += 1
            if c not in self.steps[at]:
                self.steps[at][c] = len(self.steps)
                self.steps.append({})
                self.uses.append(Counter())
            at = self.steps[at][c]
        self.uses[at][""] += 1

    def compatible(self, one: int, two: int, risk: float = 0.05) -> bool:
        """Whether both states, and the states behind them, may have the same
        frequencies, by Hoeffding's bound."""
        todo = [(one, two)]
        while todo:
            a, b = todo.pop()
            n, m = self.uses[a].total(), self.uses[b].total()
            bound = math.sqrt(0.5 * math.log(2 / risk)) * (n**-0.5 + m**-0.5)
            for c in self.uses[a].keys() | self.uses[b].keys():
                if abs(self.uses[a][c] / n - self.uses[b][c] / m) > bound:
                    return False
            todo += [(self.steps[a][c], self.steps[b][c]) for c in self.steps[a].keys() & self.steps[b].keys()]
        return True

    def fold(self, into: int, tree: int) -> None:
        """Add the counts of a tree of states to the states they now stand for."""
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.uses[a] += self.uses[b]
            for c, after in self.steps[b].items():
                if c in self.steps[a]:
                    todo.append((self.steps[a][c], after))
                else:
                    self.steps[a][c] = after

    def generalize(self) -> None:
        """Merge the states of the prefix tree, nearest to the root first."""
        kept = [0]
        while True:
            border = [(s, c, t) for s in kept for c, t in self.steps[s].items() if t not in kept]
            if not border:
                break
            parent, c, state = max(border, key=lambda x: (self.uses[x[2]].total(), x[1]))
            same = next((k for k in kept if self.compatible(k, state)), None)
            if same is None:
                kept.append(state)
            else:
                self.steps[parent][c] = same
                self.fold(same, state)
        number = {s: i for i, s in enumerate(kept)}
        self.steps = [{c: number[t] for c, t in self.steps[s].items()} for s in kept]
        self.uses = [self.uses[s] for s in kept]

    def likelihood(self, value: str) -> float:
        """Logarithm of the probability of a value."""
        at, total = 0, 0.0
        for c in [*value, ""]:
            n = self.uses[at][c]
            total += math.log(n / self.uses[at].total()) if n else UNSEEN
            at = self.steps[at].get(c, at)
        return total


@dataclass
class OrdinaryRuns:
    """Character pairs of runs that no rule marks. A pair counts 68 times more often by the
    share of its second character, and each of the 68 characters once more."""

    pairs: Counter = field(default_factory=Counter)
    firsts: Counter = field(default_factory=Counter)

    def likelihood(self, value: str) -> float:
        share = 68 / (self.firsts.total() + 68)
        return sum(
            math.log((self.pairs[a + b] + share * (self.firsts[b] + 1)) / (self.firsts[a] + 68))
            for a, b in zip(" " + value, value + " ")
        )


@dataclass
class Formats:
    """The learned formats by rule, the model of ordinary runs, and the length from which
    runs are scored."""

    automata: dict[str, Automaton]
    ordinary: OrdinaryRuns
    shortest: int = RUN_CHARS
    judged: dict[str, bool] = field(default_factory=dict)  # of short runs, most of them common words

    def match(self, value: str) -> bool:
        if len(value) >= RUN_CHARS:
            return self._judge(value)
        if value not in self.judged:
            if len(self.judged) >= JUDGED_RUNS:
                self.judged.clear()
            self.judged[value] = self._judge(value)
        return self.judged[value]

    def _judge(self, value: str) -> bool:
        usual = self.ordinary.likelihood(value)
        scores = ((a.likelihood(value), a.least) for a in self.automata.values())
        return any(s - usual > ODDS and s / (len(value) + 1) >= least - SLACK for s, least in scores)

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """All secrets of a text by start, then kind."""
        if not text:
            return []
        ruled = rule_spans(text)
        others = other_runs(text, ruled, self.shortest) if self.automata else []
        found = [s[:3] for s in ruled] + [("format", a, b) for a, b, v in others if self.match(v)]
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def infer_automaton(values: list[str]) -> Automaton:
    """The automaton of labelled credentials. ``least`` is the likelihood per
    character that 99 of 100 of them reach."""
    automaton = Automaton()
    for value in sorted(values):
        automaton.add(value)
    automaton.generalize()
    scores = sorted(automaton.likelihood(v) / (len(v) + 1) for v in values)
    automaton.least = scores[len(scores) // 100]
    return automaton


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.column(0).slice(at, SLICE_ROWS).to_pylist()


def _values(found: set[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in range(2)], ["kind", "value"])


def learn_formats(docs: DataFrame, text: str = "text", values: int = FITTED_VALUES, chars: int = FITTED_CHARS) -> Formats:
    """Learn the formats of the credentials that the rules find in ``docs``.

    All texts are searched; of the different values found, ``values`` per rule and
    ten times as many ordinary runs are fitted, chosen by hash among those of up to
    ``chars`` characters. Longer values are found and scored like all others. Without
    credentials there are no formats, and only the rules apply.
    """

    texts = docs.select(F.col(text).alias("text")).dropna()

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _slices(batches):
            yield _values({(k, v) for t in some for k, _, _, v in rule_spans(t)})

    found = texts.mapInArrow(labelled, "kind string, value string")
    found = stage(found.where(F.length("value") <= chars).distinct(), "secret-values")
    shortest = min(found.agg(F.min(F.length("value"))).first()[0] or RUN_CHARS, RUN_CHARS)

    def ordinary_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _slices(batches):
            yield _values({("ordinary", v) for t in some for _, _, v in other_runs(t, rule_spans(t), shortest)})

    others = texts.mapInArrow(ordinary_runs, "kind string, value string")
    found = found.unionByName(stage(others.where(F.length("value") <= chars).distinct(), "ordinary-runs"))
    drawn: dict[str, list[str]] = {}
    for kind, limit in [*dict.fromkeys(KINDS[:3], values).items(), ("ordinary", 10 * values)]:
        rows = found.where(F.col("kind") == kind).select("value").orderBy(F.xxhash64("value"), "value").limit(limit)
        if got := [r[0] for r in rows.collect()]:
            drawn[kind] = got
    ordinary = OrdinaryRuns()
    for value in drawn.pop("ordinary", []):
        ordinary.pairs.update(a + b for a, b in zip(" " + value, value + " "))
        ordinary.firsts.update(" " + value)
    return Formats({kind: infer_automaton(v) for kind, v in drawn.items()}, ordinary, shortest)


def find_secrets(docs: DataFrame, formats: Formats, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets`` of every document: an array of kind, start and
    end in characters, end exclusive. ``assign``, ``access`` and ``hex`` come from
    the rules, ``format`` from the learned formats.

    Null and empty texts have none. Repeated rows give repeated rows, an empty table
    none; other columns are ignored.
    """

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in formats.spans(t)] for t in texts], dtype=object)

    return docs.select(F.col(key).alias("doc_id"), spans(F.col(text)).alias("secrets"))


def redact_secrets(docs: DataFrame, formats: Formats, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret of its texts replaced by ``mark``. Overlapping
    secrets become one mark; texts without secrets, null ones too, stay as they are."""

    def clean(t: str | None) -> str | None:
        parts, at = [], 0
        for _, a, b in formats.spans(t):
            if a >= at:
                parts += [t[at:a], mark]
            at = max(at, b)
        return "".join([*parts, t[at:]]) if parts else t

    # Rows go to Python a hundred at a time; Arrow would hold ten thousand texts, twice.
    return docs.withColumn(text, F.udf(clean, "string", useArrow=False)(F.col(text)))
