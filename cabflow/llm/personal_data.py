"""Personal data in texts: fixed patterns first, then a tagger for what patterns can't describe.

E-mail and network addresses, card numbers and international phone numbers have written forms that
patterns match. A linear-chain conditional random field over the shapes of words adds what is told
by its surroundings: names of people, national phone numbers and spelled-out e-mail addresses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabflow.llm.tagged_examples import examples

PATTERN_KINDS = ("email", "ip", "card", "phone")
TAGGED_KINDS = ("name", "phone", "email")
#: Outside, then beginning and inside of each kind.
TAGS = ("O",) + tuple(f"{part}-{kind}" for kind in TAGGED_KINDS for part in "BI")

# ---------------------------------------------------------------------------
# Patterns
# ---------------------------------------------------------------------------

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A match never ends within a run of digits, so starting only at the first of a run loses none.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # Where the last match or at-sign ended: a local part starts no earlier.
    for domain in _DOMAIN.finditer(text):
        free = max(free, text.rfind("@", free, domain.start()) + 1)
        start = free + len(text[free:domain.start()].rstrip(_LOCAL))
        if start < domain.start():
            yield start, domain.end()
            free = domain.end()
        else:
            free = domain.start() + 1


def _is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def _is_card(found: str) -> bool:
    digits = [int(d) for d in found if d.isdigit()] if len(found) < 40 else []
    if not 16 <= len(digits) <= 19:
        return False
    return (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(_NOT_DIGITS.sub("", found)) <= 15


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of everything the patterns find, by kind as in ``PATTERN_KINDS``, then
    place. Matches of one kind are the leftmost ones and don't overlap; a match that fails the check
    of its digits isn't tried again shorter."""
    spans = [("email", *span) for span in _emails(text)] if "@" in text else []
    for kind, pattern, passes in (("ip", _IP, _is_ip), ("card", _CARD, _is_card)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if passes(m.group())]
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if _is_phone(m.group())]
    return spans


# ---------------------------------------------------------------------------
# Conditional random field
# ---------------------------------------------------------------------------

_DIGIT = re.compile(r"[0-9]")
_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_LOWER = re.compile(r"[a-zß-öø-ÿ]+")
_EDGES = ".,;:!?\"'()[]<>*|"
#: Words that take part in scoring the tag of a word, counted from it.
_AROUND = (0, -1, 1, -2)


def _cue(word: str) -> str:
    # With what closes it: "is." ends a sentence where "is" leads on.
    return word.lstrip(_EDGES).lower()


def word_features(word: str, cues: frozenset[str] = frozenset()) -> tuple[str, ...]:
    """The shape of a word (digits as 9, capitals as A, runs of small letters as a), its first and
    last character if they are punctuation, and the word itself if it is a cue."""
    found = ["shape " + _LOWER.sub("a", _UPPER.sub("A", _DIGIT.sub("9", word.strip(_EDGES))))[:24]]
    if _cue(word) in cues:
        found.append("word " + _cue(word))
    if word[:1] in _EDGES:
        found.append("opens " + word[:1])
    if word[-1:] in _EDGES:
        found.append("closes " + word[-1:])
    return tuple(found)


@dataclass
class Tagger:
    """Weights of a linear-chain conditional random field. A word's tag is scored by features of
    the words around it, at the places in ``_AROUND``, and by the tag before."""

    columns: dict[str, int]
    cues: frozenset[str]
    weights: np.ndarray = field(repr=False)
    steps: np.ndarray = field(repr=False)

    def scores(self, features: tuple[str, ...]) -> np.ndarray:
        """What a word with these features adds to the tags at each place in ``_AROUND``."""
        return self.weights[:, [self.columns[f] for f in features if f in self.columns]].sum(axis=1)


def _padded(sequences: list[np.ndarray], fill: float = 0) -> np.ndarray:
    out = np.full((len(sequences), max(map(len, sequences)), *sequences[0].shape[1:]), fill, sequences[0].dtype)
    for row, sequence in zip(out, sequences):
        row[:len(sequence)] = sequence
    return out


def best_tags(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Viterbi decoding of many sequences at once: the best tag at each place, given the padded tag
    ``scores`` (sequence, place, tag) and the score of each step between tags."""
    came_from = np.zeros(scores.shape, np.int8)
    best, last = scores[:, 0], np.array(scores[:, 0])
    for at in range(1, scores.shape[1]):
        paths = best[:, :, None] + steps
        came_from[:, at] = paths.argmax(axis=1)
        best = paths.max(axis=1) + scores[:, at]
        last[lengths > at] = best[lengths > at]
    tags = np.zeros(scores.shape[:2], np.int8)
    now = last.argmax(axis=1)
    for at in range(scores.shape[1] - 1, -1, -1):
        tags[:, at] = now
        inside = (at > 0) & (at < lengths)
        now = np.where(inside, came_from[np.arange(len(now)), at, now], now)
    return tags


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit_tagger(sentences: list[tuple[list[str], list[str]]], rounds: int = 120, rate: float = 0.1,
               decay: float = 5e-4, step_decay: float = 2e-2) -> Tagger:
    """Fit by the likelihood of the tags of ``(words, tags)`` sentences, with Adam steps over all of
    them. Words that stand outside of what is tagged in three sentences or more serve as cues. The scores of steps between
    tags are held smaller than those of features, so that most words can be decided on their own."""
    seen: dict[str, int] = {}
    for words, tags in sentences:
        for word in {_cue(w) for w, tag in zip(words, tags) if tag == "O"}:
            seen[word] = seen.get(word, 0) + 1
    cues = frozenset(w for w, n in seen.items() if n >= 3 and w[:1].isalpha())
    columns: dict[str, int] = {}
    used = [[[columns.setdefault(f, len(columns)) for f in word_features(w, cues)] for w in words]
            for words, _ in sentences]
    lengths = np.array([len(words) for words, _ in sentences])
    longest, k = lengths.max(), len(TAGS)
    present = np.zeros((len(sentences), longest + 3, len(columns)), np.float32)
    for i, words in enumerate(used):
        for at, found in enumerate(words):
            present[i, at + 2, found] = 1
    views = [present[:, 2 + place:2 + place + longest] for place in _AROUND]
    real = np.arange(longest) < lengths[:, None]
    gold = _padded([np.array([TAGS.index(t) for t in tags]) for _, tags in sentences])
    marked = (np.eye(k)[gold] * real[..., None])
    gold_steps = np.einsum("sti,stj->ij", marked[:, :-1], marked[:, 1:])
    flat = np.zeros(len(_AROUND) * len(columns) * k + k * k)
    mean, spread = np.zeros_like(flat), np.zeros_like(flat)
    hold = np.where(np.arange(len(flat)) < len(flat) - k * k, decay, step_decay)
    for step in range(1, rounds + 1):
        weights, steps = flat[:-k * k].reshape(-1, len(columns), k), flat[-k * k:].reshape(k, k)
        scores = sum(view @ w for view, w in zip(views, weights))
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for at in range(1, longest):
            ahead[:, at] = _log_sum(ahead[:, at - 1, :, None] + steps, 1) + scores[:, at]
        for at in range(longest - 2, -1, -1):
            on = _log_sum(steps + (scores[:, at + 1] + back[:, at + 1])[:, None, :], 2)
            back[:, at] = np.where((at + 1 < lengths)[:, None], on, 0)
        total = _log_sum(ahead[np.arange(len(lengths)), lengths - 1], 1)[:, None]
        chance = np.exp(ahead + back - total[..., None]) * real[..., None]
        pairs = np.exp(ahead[:, :-1, :, None] + steps + (scores + back)[:, 1:, None, :] - total[..., None, None]) \
            * real[:, 1:, None, None]
        wrong = (chance - marked).reshape(-1, k)
        slope = np.concatenate([(view.reshape(-1, len(columns)).T @ wrong).ravel() for view in views]
                               + [(pairs.sum(axis=(0, 1)) - gold_steps).ravel()]) / len(lengths) + hold * flat
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        flat = flat - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return Tagger(columns, cues, flat[:-k * k].reshape(-1, len(columns), k), flat[-k * k:].reshape(k, k))


_WORD = re.compile(r"\S+")
_MOST_WORDS = 300_000


class _Numbers(dict):
    """The number of every word's features, looked up for words met lately. Number 0 stands for the
    place before or after a text; words with the same telling features share one."""

    def __init__(self, model: Tagger):
        super().__init__()
        self._model, self.features = model, {("nothing",): 0}

    def __missing__(self, word: str) -> int:
        if len(self) >= _MOST_WORDS:
            self.clear()
        model = self._model
        small = word.isalpha() and word.islower() and word not in model.cues
        telling = tuple(f for f in word_features("a" if small else word, model.cues) if f in model.columns)
        number = self[word] = self.features.setdefault(telling, len(self.features))
        return number


class Decoder:
    """Tags the words of many texts at once.

    A word whose score for O leads by more than its neighbours' tags could make up for is O on the
    best path, so the chain falls apart there and only the stretches in between are decoded.
    """

    def __init__(self, model: Tagger):
        self.model, self._numbers = model, _Numbers(model)
        steps = model.steps
        # How far each other tag may lag behind O at a word and still win through the steps.
        self.reach = np.array([(steps[:, y] - steps[:, 0]).max() + (steps[y] - steps[0]).max()
                               for y in range(1, len(TAGS))])
        self._table = np.zeros((0, len(_AROUND), len(TAGS)))

    def _look_up(self, words: list[str]) -> np.ndarray:
        numbers = np.zeros(len(words) + 3, np.int32)
        numbers[2:-1] = np.fromiter(map(self._numbers.__getitem__, words), np.int32, len(words))
        if len(self._table) < len(self._numbers.features):
            self._table = np.array([self.model.scores(f) for f in self._numbers.features])
            leads = (self._table[..., 1:] - self._table[..., :1])
            leads[:, 0] += self.reach
            self._most = leads.max(axis=2)
        return numbers

    def _stretches(self, words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        """Start and tag scores of each stretch of words that O doesn't win for sure."""
        numbers = self._look_up(words)
        # The sum of each place's most is a quick upper bound; what it leaves is scored in full.
        most = sum(self._most[:, i][numbers[2 + place:2 + place + len(words)]] for i, place in enumerate(_AROUND))
        left = np.flatnonzero(most >= 0)
        scores = sum(self._table[:, i][numbers[left + 2 + place]] for i, place in enumerate(_AROUND))
        unsure = (scores[:, 1:] - scores[:, :1] + self.reach >= 0).any(axis=1) if len(left) else []
        left, scores = left[unsure], scores[unsure]
        for part in np.split(np.arange(len(left)), np.flatnonzero(np.diff(left) > 1) + 1):
            if len(part):
                found = scores[part]
                if left[part[0]]:
                    found[0] += self.model.steps[0]
                if left[part[-1]] < len(words) - 1:
                    found[-1] += self.model.steps[:, 0]
                yield int(left[part[0]]), found

    def tags(self, texts: list[list[str]]) -> Iterator[tuple[int, int, str]]:
        """``(text, word, tag)`` of each word tagged as part of something."""
        stretches, places = [], []
        for number, words in enumerate(texts):
            for start, scores in self._stretches(words) if words else ():
                stretches.append(scores)
                places.append((number, start))
        # Stretches of like length go together, longer ones in smaller groups.
        groups: dict[int, list[int]] = {}
        for i, scores in enumerate(stretches):
            groups.setdefault(len(scores).bit_length(), []).append(i)
        for some in groups.values():
            lengths = np.array([len(stretches[i]) for i in some])
            tags = best_tags(_padded([stretches[i] for i in some]), lengths, self.model.steps)
            tags[np.arange(tags.shape[1]) >= lengths[:, None]] = 0
            for row, word in zip(*np.nonzero(tags)):
                number, start = places[some[row]]
                yield number, start + int(word), TAGS[tags[row, word]]


def _places(text: str) -> list:
    """Start and end of every word."""
    lengths = np.fromiter(map(len, text.split()), np.int64)
    ends = np.cumsum(lengths + 1) - 1
    if ends[-1] == len(text):  # One blank between words and none around them.
        return np.column_stack((ends - lengths, ends)).tolist()
    return [m.span() for m in _WORD.finditer(text)]


#: What a span of each kind is made of at least; the tagger sees shapes, not every character.
_PLAUSIBLE = {"name": re.compile(r"[A-ZÀ-ÖØ-Þ][A-Za-zÀ-ÖØ-öø-ÿ'’-]*(?:\s+[A-ZÀ-ÖØ-Þ][A-Za-zÀ-ÖØ-öø-ÿ'’.-]*){0,4}"),
              "phone": re.compile(r"\(?(?:[0-9][() ./-]{0,3}){7,15}"),
              "email": re.compile(r"\S+\s+\W?(?i:at)\W?\s+\S+(?:\s+\W?(?i:dot)\W?\s+\S+)*")}


def tagged_spans(texts: list[str], decoder: Decoder) -> list[list[tuple[str, int, int]]]:
    """``(kind, start, end)`` of what the tagger finds in each text, by place. Punctuation around
    it is left out."""
    spans: list[list] = [[] for _ in texts]
    last: tuple = ()
    for number, word, tag in sorted(decoder.tags([t.split() for t in texts])):
        kind = tag[2:]
        if tag[0] == "I" and last == (number, word - 1, kind):
            spans[number][-1][2] = word
        else:
            spans[number].append([kind, word, word])
        last = number, word, kind
    found = []
    for text, mine in zip(texts, spans):
        words = _places(text) if mine else []
        placed = []
        for kind, first, end in mine:
            start, stop = words[first][0], words[end][1]
            inner = text[start:stop].rstrip(_EDGES + " ")
            start, stop = start + len(inner) - len(inner.lstrip(_EDGES.replace("(", ""))), start + len(inner)
            if _PLAUSIBLE[kind].fullmatch(text, start, stop):
                placed.append((kind, start, stop))
        found.append(placed)
    return found


def train_tagger(labelled: DataFrame, most_sentences: int = 5000) -> Tagger:
    """Fit the tagger to a small table ``(words array<string>, tags array<string>)`` with tags from
    ``TAGS``, using at most ``most_sentences`` of its rows."""
    rows = labelled.where("size(words) > 0 AND size(words) = size(tags)").orderBy("words", "tags") \
        .limit(most_sentences).collect()
    return fit_tagger([(row["words"], row["tags"]) for row in rows])


def labelled_sentences(spark) -> DataFrame:
    """The library's own small table of labelled English sentences."""
    return spark.createDataFrame(examples(), "words array<string>, tags array<string>")


def find_personal_data(docs: DataFrame, model: Tagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, spans, tagged)``: for every whole text, what the patterns find (by kind as in
    ``PATTERN_KINDS``, then place) and what the tagger adds (by place), as arrays of
    ``(kind, start, end)`` in characters, the end exclusive.

    What the tagger finds where a pattern matched already is left out. Null and empty texts have no
    spans, repeated rows are judged again, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans_type = "array<struct<kind: string, start: int, end: int>>"
    arrow_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = [t or "" for t in part[1].to_pylist()]
                fixed = [pattern_spans(t) for t in texts]
                added = [[s for s in more if not any(s[1] < end and start < s[2] for _, start, end in known)]
                         for known, more in zip(fixed, tagged_spans(texts, decoder))]
                yield pa.RecordBatch.from_arrays([part[0], *(pa.array(
                    [[dict(zip(("kind", "start", "end"), s)) for s in row] for row in column], arrow_type)
                    for column in (fixed, added))], ["doc_id", "spans", "tagged"])

    id_type = dict(docs.dtypes)[id_column]
    return docs.select(id_column, text_column) \
        .mapInArrow(find, f"doc_id {id_type}, spans {spans_type}, tagged {spans_type}")
