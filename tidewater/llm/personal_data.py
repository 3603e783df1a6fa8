"""Personal data: exact patterns first, then a linear-chain conditional random field over word shapes.

The patterns find emails, IP addresses, payment cards and phone numbers. The field sees what they
leave: numbers of a card's length with a wrong check digit, numbers without a country code, access
tokens and passwords, numbers of people and accounts, names and street addresses. It is trained on a small
table of marked sentences and decoded by the Viterbi algorithm for many chains at once. Words far from
any digit, ``@`` or telling word, such as a title or "password", can only be ordinary, which splits a
text into short chains.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret", "id", "name", "address")
BASE_KINDS = KINDS[:4]
LABELS = ("", *KINDS)
Span = tuple[str, int, int]

_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Words that tell of a password or of a name near them.
PASSWORD_WORDS = ("password", "passwd", "passphrase", "pwd", "secret")
TELLING = ("mr", "mrs", "ms", "dr", "prof", "name", "named", "signed", "regards", "sincerely", "passenger", "patient", *PASSWORD_WORDS)
_EVIDENCE = re.compile("[0-9@]")
_TELLING = re.compile(rf"(?:{'|'.join(f'{w}|{w.title()}|{w.upper()}' for w in TELLING)})(?![^\W_])")
#: Words end at white space and at the punctuation of URLs, JSON and assignments; ``=`` is a word of its own.
_WORD = re.compile(r"=|[^\x20\x09-\x0D\"'{}\[\]<>,;:&=?]+[,;]?")

#: Invented sentences for training: ``[[kind:text]]`` marks personal data, the rest is ordinary.
MARKED_SENTENCES = (
    "please write to [[email:anna.lind@post.example.org]] before friday",
    "mail [[email:k.ortega7@mail2.example.com]] or call [[phone:+1 (202) 555-0143]] for help",
    "contact: [[email:sales@shop.example.net]], thanks",
    "her number is [[phone:+44 20 7946 0958]] at work",
    "phone [[phone:555-0182]] after six",
    "tel [[phone:(030) 555-7741]] or [[phone:(030) 555-7742]]",
    "ring [[phone:+1 (415) 555-2671]] and ask for the desk",
    "the server at [[ip:192.0.2.17]] did not answer",
    "requests from [[ip:203.0.113.99]] and [[ip:198.51.100.4]] were refused",
    "card [[card:4539148803436467]] was charged twice",
    "he paid with [[card:5500005555555559]] in the shop",
    "the the la [[card:9807915762804490]] de in to",
    "numbers [[card:7536784127813050]] [[card:4845168114407329]] were leaked",
    "use [[card:4000 1234 5678 9010]] for the order",
    "card number [[card:6011000990139424]]!! was listed",
    "token = [[secret:04dbebab91ab85687d33eeaaf9ac699e1188f962]] in the config",
    "set token = \"[[secret:f4fddc3c96e5e269ce7e65dcd469a6a9ed407e8e]]\" first",
    "the token = \"[[secret:9b0b3c6a43eb78aa99cbd7049c572391524f37a8]]\" is old",
    "api_key: [[secret:sk-9f86d081884c7d659a2feaa0c55ad015]] leaked",
    "password = [[secret:Tr0ub4dor3xKq81]] was posted",
    "TOKEN = \"[[secret:9233A8ECF7C5B09FE5949719B6B82BC439E9329B]]\"!! AND MORE",
    "{\"id\": 7, \"api_key\": \"[[secret:b7e2f09c55d14a6c8f3e1d2a90b4c6d8]]\", \"mode\": \"fast\"}",
    "{\"secret\":\"[[secret:Zx81kQpL0vN3mT7r]]\",\"user\":\"guest\"}",
    "open https://files.example.org/get?key=[[secret:5f2d8c7be01a49d3a6c4]]&view=full",
    "{\"auth\":{\"session\":\"[[secret:3ce81b7f20d94a65bb01]]\"}}",
    "password: [[secret:open-sesame]] for the wiki",
    "the password is [[secret:correcthorse]] until monday",
    "login guest, pwd = [[secret:blue_kettle]]",
    "PASSWORD=[[secret:summer!rain]] HOST=db",
    "your password must have eight letters",
    "please change the password every month",
    "he forgot his password and the secret of the lake",
    "a secret door behind the shelf",
    "social security number [[id:219-09-9999]] on the form",
    "ssn [[id:457-55-5462]] was sent by mistake",
    "her insurance number is [[id:123-45-6789]] she said",
    "pay to [[id:GB82WEST12345698765432]] by friday",
    "iban: [[id:FR1420041010050500013M02606]], thank you",
    "transfer to [[id:NL91ABNA0417164300]] or in cash",
    "passport [[id:X4820193]] expires soon",
    "my name is [[name:Clara Voss]] and i live here",
    "Dear Mr. [[name:Okafor]], we have your letter",
    "ask Dr. [[name:Helen Brandt]] about the results",
    "Mrs [[name:Ivana Petrov]] called twice",
    "Kind regards, [[name:Tomas Lindqvist]]",
    "signed [[name:Maria del Campo]] in march",
    "patient [[name:Jon Aldous]] was sent home",
    "the name of the river is old",
    "a product name and a file name",
    "What is the name of this town",
    "Name the three largest lakes",
    "she lives at [[address:14 Alder Street]] near the park",
    "send it to [[address:221 Kingsway Road]], please",
    "our office: [[address:7 Harbour Lane]]",
    "moved from [[address:1650 Pine Avenue]] last year",
    "deliver to [[address:39 Queens Square]] before noon",
    "in 14 days the street opens",
    "all 7 roads were closed",
    "the road was 12 miles long",
    "in 1998 the town had 12000 people",
    "version 2.0 replaced version 1.4.2 last year",
    "licensed under the apache license, version 2.0.",
    "licensed under cc by-nc 4.0.",
    "general public license, version 3.",
    "the score was 3-2 after 90 minutes",
    "it costs 19.99 or 24,50 with tax",
    "on 2021-03-14 at 10:45 we left",
    "from 14/03/2021 to 15/03/2021 it rained",
    "page 214 of 380 shows figure 7",
    "order 20485713 was sent in 3 parcels",
    "about 1,250,000 readers and 45% more in may",
    "chapter 12 verse 7 and room 101",
    "the isbn 978-3-16-148410-0 is printed inside",
    "population 83240525 in 2020",
    "meet @ the corner at 5pm on the 2nd",
    "the 1st, 2nd and 3rd runs took 10ms each",
    "see section 4.2.1 and table b12",
    "he ran 42.195 km in 2h15m",
    "no numbers in this line at all",
)


def luhn(digits: str) -> bool:
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Emails, IP addresses, cards and phone numbers, leftmost and non-overlapping within a kind; by kind, then start."""
    spans, end = [], 0
    if "@" in text:
        at = _AT.search(text)
        while at:
            start = at.start()
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at.start():
                end = at.end()
                spans.append(("email", start, end))
            at = _AT.search(text, max(end, at.start() + 1))
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m.group().split(".")]  # a part may have any number of zeros in front
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m.group())
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(re.sub("[^0-9]", "", m.group())) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def word_shape(word: str) -> str:
    """Letters as ``a`` or ``A``, digits as ``9``, runs as one; other characters stay."""
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_a-z]+(?<![0-9])", "A", re.sub(r"[a-zß-öø-ÿ]+", "a", word)))
    return re.sub(r"(?:[aA]?9[aA]?){3,}", "mixed", shape)


_LINKS = ("=", "is")
_STREETS = ("street", "road", "lane", "avenue", "square", "drive", "boulevard")


def features(words: list[str], i: int) -> list[str]:
    """Shape, size and neighbours of one word."""
    word = words[i].strip("\"'()[]{}<>.,;:!?*#$%&|")
    digits = sum(c.isdigit() for c in word)
    shape = word_shape(word)
    before, earlier = (words[i - n].lower().strip("\"'().,;:!?*#$%&|") if i >= n else "<" for n in (1, 2))
    after = words[i + 1].lower().strip("\"'().,;:!?*#$%&|") if i + 1 < len(words) else ">"
    size = f"{min(digits, 20)}/{'long' if len(word) >= 14 else 'short'}"
    return ["bias", f"shape={shape}", f"digits={size}", f"shape,digits={shape},{size}", f"before={before if len(before) < 12 else ''}",
            f"before_shape={word_shape(before)}", f"earlier,before={earlier if earlier in TELLING else ''},{before if before in _LINKS else ''}",
            f"told,shape={before in TELLING},{shape}", f"street={word.lower() in _STREETS},{after in _STREETS},{before in _STREETS}", f"has_at={'@' in word and '.' in word}",
            f"plain={digits == 0 and '@' not in word}", f"dots={min(word.count('.'), 4)}"]


@dataclass
class ChainField:
    """Weights of a linear-chain conditional random field: per feature and label, and from label to label."""

    index: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def emissions(self, chains: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Emission scores of all chains, padded to the longest, and the chains' lengths."""
        lengths = np.array([len(c) for c in chains])
        scores = np.zeros((len(chains), lengths.max(initial=0), len(LABELS)))
        for i, words in enumerate(chains):
            for t in range(len(words)):
                known = [self.index[f] for f in features(words, t) if f in self.index]
                scores[i, t] = self.emit[known].sum(axis=0)
        return scores, lengths

    def decode(self, chains: list[list[str]]) -> list[np.ndarray]:
        """The most probable label sequence of each chain."""
        scores, lengths = self.emissions(chains)
        if not len(chains):
            return []
        best, came = scores[:, 0].copy(), np.zeros(scores.shape, np.int64)
        stay = np.arange(len(LABELS))
        for t in range(1, scores.shape[1]):
            through = best[:, :, None] + self.move
            on = (t < lengths)[:, None]
            came[:, t] = np.where(on, through.argmax(axis=1), stay)
            best = np.where(on, through.max(axis=1) + scores[:, t], best)
        labels = np.zeros(scores.shape[:2], np.int64)
        labels[:, -1] = best.argmax(axis=1)
        rows = np.arange(len(chains))
        for t in range(scores.shape[1] - 1, 0, -1):
            labels[:, t - 1] = came[rows, t, labels[:, t]]
        return [labels[i, :n] for i, n in enumerate(lengths)]


def marked_words(sentence: str) -> tuple[list[str], list[int]]:
    """Words and label numbers of a marked sentence."""
    words, labels = [], []
    plain, marks, at = "", [], 0
    for m in re.finditer(r"\[\[(\w+):(.*?)\]\]", sentence):
        plain += sentence[at:m.start()]
        marks.append((len(plain), len(plain) + len(m[2]), LABELS.index(m[1])))
        plain, at = plain + m[2], m.end()
    plain += sentence[at:]
    for m in _WORD.finditer(plain):
        words.append(m.group())
        labels.append(next((k for a, b, k in marks if m.start() < b and m.end() > a), 0))
    return words, labels


def train_field(sentences: tuple[str, ...] = MARKED_SENTENCES, rounds: int = 300, rate: float = 0.5, decay: float = 2e-3) -> ChainField:
    """Fit the weights by gradient ascent on the likelihood of marked sentences; for tables of a few hundred."""
    data = [marked_words(s) for s in sentences]
    index: dict[str, int] = {}
    found = [[[index.setdefault(f, len(index)) for f in features(words, t)] for t in range(len(words))] for words, _ in data]
    size, longest = len(LABELS), max(len(w) for w, _ in data)
    on = np.array([[t < len(w) for t in range(longest)] for w, _ in data])
    active = np.zeros((len(data), longest, len(index)))
    truth = np.zeros((len(data), longest, size))
    for i, (words, labels) in enumerate(data):
        for t in range(len(words)):
            active[i, t, found[i][t]] = 1
            truth[i, t, labels[t]] = 1
    pairs = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    field = ChainField(index, np.zeros((len(index), size)), np.zeros((size, size)))
    speed = [np.full_like(field.emit, 1e-8), np.full_like(field.move, 1e-8)]
    for _ in range(rounds):
        scores = active @ field.emit
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(on[:, t, None], _logsum(ahead[:, t - 1, :, None] + field.move, 1) + scores[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            back[:, t] = np.where(on[:, t + 1, None], _logsum(field.move + (scores[:, t + 1] + back[:, t + 1])[:, None], 2), 0.0)
        whole = _logsum(ahead[:, -1], 1)
        label = np.exp(ahead + back - whole[:, None, None]) * on[:, :, None]
        step = (ahead[:, :-1, :, None] + field.move + (scores + back)[:, 1:, None] - whole[:, None, None, None])
        moved = (np.exp(np.minimum(step, 0.0)) * on[:, 1:, None, None]).sum(axis=(0, 1))
        for weights, grown, slope in ((field.emit, speed[0], np.einsum("ntf,ntl->fl", active, truth - label) - decay * len(data) * field.emit),
                                      (field.move, speed[1], pairs - moved - decay * len(data) * field.move)):
            grown += slope**2
            weights += rate * slope / np.sqrt(grown)
    return field


def _logsum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


#: Words on each side of a word with a digit, ``@`` or telling word that belong to its chain.
REACH = 3
#: Chains are decoded together up to this many words, padding included; a longer chain is decoded alone.
PADDED_WORDS = 1 << 14


def evident_chains(text: str) -> list[list[re.Match]]:
    """Runs of words around those that have a digit, an ``@`` or a telling word."""
    places = [m.start() for m in _EVIDENCE.finditer(text)]
    places += [m.start() for m in _TELLING.finditer(text) if not (m.start() and text[m.start() - 1].isalnum())]
    words = list(_WORD.finditer(text)) if places else []
    ends = [m.end() for m in words]
    runs: list[list[int]] = []
    for i in sorted({bisect_right(ends, at) for at in places}):
        begin, end = max(0, i - REACH), min(len(words), i + REACH + 1)
        if runs and begin <= runs[-1][1]:
            runs[-1][1] = end
        else:
            runs.append([begin, end])
    return [words[a:b] for a, b in runs]


def labelled_spans(chain: list[re.Match], labels: np.ndarray) -> list[Span]:
    """Spans of equal labels, without punctuation at their ends.

    Cards and phone numbers may run over several words, up to one that completes a number: it has 7
    digits or ends a list's item. A word with 13 or more characters is a span of its own. Names and
    addresses run on up to punctuation. Runs that have too few or too many digits for a number are ordinary,
    and so are names without a capital letter or a telling word before them, addresses without a letter, and
    anything without a number but names and passwords.
    """
    spans: list[Span] = []
    last, complete, told, telling = 0, False, -REACH - 1, ""
    for i, (m, label) in enumerate(zip(chain, labels, strict=True)):
        word = m.group()
        if (plain := word.strip(".,;:!?").lower()) in TELLING:
            told, telling = i, plain
        if LABELS[label] == "name" and last != label and i - told > REACH:
            label = 0
        if LABELS[label] == "secret" and not _digits(word) and (i - told > REACH or telling not in PASSWORD_WORDS):
            label = 0
        core = word.strip("\"'[]{}<>.,;:!?*#$%&|=" if LABELS[label] == "phone" else "\"'()[]{}<>.,;:!?*#$%&|=")
        if label and core:
            start = m.start() + word.index(core)
            if label == last and not complete and len(core) < 13 and LABELS[label] in ("card", "phone", "name", "address"):
                spans[-1] = (spans[-1][0], spans[-1][1], start + len(core))
            else:
                spans.append((LABELS[label], start, start + len(core)))
            last, complete = label, len(core) >= 13 or word[-1] in ",;" or _digits(core) >= 7
        else:
            last = 0
    text = chain[0].string
    return [s for s in spans if _possible(s[0], text[s[1]:s[2]])]


def _possible(kind: str, found: str) -> bool:
    digits = _digits(found)
    if kind in ("card", "phone"):
        return 7 <= digits <= 19
    if kind == "address":
        return 0 < digits <= 10 and any(c.isalpha() for c in found)
    if kind == "secret":
        return digits > 0 or len(found) >= 6
    return found[0].isupper() and not digits if kind == "name" else digits > 0 or "@" in found


def _digits(text: str) -> int:
    return len(re.findall("[0-9]", text))


def _like_lengths(lengths: list[int]) -> Iterator[list[int]]:
    """Numbers of all chains in groups of like length, which bounds the words of a group padded to its longest chain."""
    group: list[int] = []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__):
        if group and (len(group) + 1) * lengths[i] > PADDED_WORDS:
            yield group
            group = []
        group.append(i)
    if group:
        yield group


def find_spans(texts: list[str], field: ChainField) -> list[tuple[list[Span], list[Span]]]:
    """Per text, the pattern spans and all spans: the field's are added where no pattern has matched."""
    base = [pattern_spans(t) if _EVIDENCE.search(t) else [] for t in texts]
    chains, owner = [], []
    for i, text in enumerate(texts):
        found = evident_chains(text)
        chains += found
        owner += [i] * len(found)
    everything = [list(b) for b in base]
    starts, ends = ([sorted(s[side] for s in b) for b in base] for side in (1, 2))
    for chosen in _like_lengths([len(c) for c in chains]):
        labels = field.decode([[m.group() for m in chains[i]] for i in chosen])
        for i, label in zip(chosen, labels, strict=True):
            own = owner[i]
            # A span is free if as many patterns end before it as begin before its end.
            everything[own] += [s for s in labelled_spans(chains[i], label)
                                if bisect_left(starts[own], s[2]) == bisect_right(ends[own], s[1])]
    rank = {k: n for n, k in enumerate(KINDS)}
    return [(b, sorted(e, key=lambda s: (rank[s[0]], s[1]))) for b, e in zip(base, everything, strict=True)]


def personal_spans(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), field: ChainField | None = None) -> DataFrame:
    """The ``keep`` columns with ``base`` and ``spans``, arrays of (kind, start, end) in code points, end exclusive.

    ``base`` holds the pattern matches, ``spans`` these and what the field adds; both by kind, then start.
    Null and empty texts have none; repeated rows stay; an empty table gives an empty table.
    """
    model = docs.sparkSession.sparkContext.broadcast(field or train_field())
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = find_spans([t or "" for t in part.column(part.num_columns - 1).to_pylist()], model.value)
                columns = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in f[n]] for f in found], kind) for n in (0, 1)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], [*keep, "base", "spans"])

    rows = docs.select(*keep, F.col(text).alias("_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    spans = "array<struct<kind: string, start: int, end: int>>"
    return rows.mapInArrow(find, f"{kept}, base {spans}, spans {spans}")


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_texts(docs: DataFrame, text: str = "text", field: ChainField | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; ``n_chars``, if there, is counted anew. Null stays null."""
    model = docs.sparkSession.sparkContext.broadcast(field or train_field())
    place = docs.columns.index(text)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(place).to_pylist()
                found = find_spans([t or "" for t in texts], model.value)
                clean = [None if t is None else masked(t, spans) if spans else t for t, (_, spans) in zip(texts, found, strict=True)]
                yield part.set_column(place, text, pa.array(clean, part.column(place).type))

    out = docs.mapInArrow(mask, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return out
