"""Detect and redact credentials in text using only built-in Spark functions.

Regex rules detect known secret formats. Other long tokens are scored by two character-level Markov chains, one
trained on random strings and one on ordinary identifiers. A token is flagged if it is much more likely under the
random-string model.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    explode,
    get,
    greatest,
    initcap,
    instr,
    left,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from vanelog.llm.columns import let, literal_array, prefix_scan
from vanelog.llm.sampling import bounded_sample


class SecretRule(NamedTuple):
    """Regex rule. ``group`` captures the secret, which must end the match and have at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int
    shortest: int


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 0, 32),
)
RANDOM_STRING_RULE = SecretRule("random", r"[A-Za-z0-9+/_-]{16,}", 0, 16)

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_SPANS_TYPE = "array<struct<start:int,priority:int,end:int,kind:string>>"

# Common words in source code identifiers, for corpora with too little code to learn them from.
_CODE_WORDS = """
    abstract account adapter application array authentication background buffer builder cache callback check
    client column config connection context controller count create database default delete document element
    event exception execute factory file format function get handler header helper image index initialize input
    instance interface item json key length list load manager max message method model module name network number
    object option output page parse path private project provider public query queue read request resource
    response result schema search service session set size source status storage stream string system table task
    test text thread timeout type update user value version view widget window with worker write zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) for each character transition, as a flattened matrix.

    Rows index the previous character, with row 0 as the start state. Columns index the next character.
    """

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in nats. Positive values mean it is more likely random."""
        table = literal_array(self.log_ratios, "double")
        return aggregate(
            _transition_indices(token), lit(0.0), lambda acc, idx: acc + table[idx]
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on all (sample string, is_random boolean) rows, dropping rows with nulls.

    Only the transition counts, a few thousand values, are collected to the driver. With no samples every score is 0.
    """
    transitions_df = samples.dropna(subset=["sample", "is_random"]).select(
        "is_random", explode(_transition_indices(col("sample"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition_idx, count in (
        transitions_df.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][divmod(transition_idx, len(_ALPHABET))] = count
    probs = zip(_fit_markov_chain(counts[True]), _fit_markov_chain(counts[False]))
    return RandomnessModel(
        tuple(math.log(p_random / p_identifier) for p_random, p_identifier in probs)
    )


def generate_labelled_samples(
    docs: DataFrame, sample_docs: int = 200, num_synthetic: int = 4000
) -> DataFrame:
    """Generate labelled training rows for an unlabelled corpus.

    Identifiers are built from the words of at most ``sample_docs`` documents, plus ``num_synthetic`` more from common
    code words. Another ``num_synthetic`` rows are random strings: hash digests in encodings typical of keys.
    """
    ids_df = docs.sparkSession.range(num_synthetic)
    code_words = lit(_CODE_WORDS)
    code_words_df = ids_df.select(
        array(
            *(
                _choose_by_hash(code_words, col("id"), lit(position))
                for position in range(3)
            )
        ).alias("words")
    )
    sample_df = bounded_sample(
        docs.select("doc_id", "text"), sample_docs, col("doc_id")
    )
    phrases = regexp_extract_all(
        lower("text"), lit(r"\b[a-z]{2,24} [a-z]{2,24} [a-z]{2,24}\b"), 0
    )
    corpus_words_df = (
        sample_df.select(explode(phrases).alias("phrase"))
        .distinct()
        .select(split("phrase", " "))
    )
    identifiers_df = code_words_df.union(corpus_words_df).select(
        _generate_identifier(col("words")), lit(False)
    )
    return identifiers_df.union(
        ids_df.select(_random_string(col("id")), lit(True))
    ).toDF("sample", "is_random")


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    threshold: float = 8.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: the (kind, start, end) span of every match in the full ``text``, in code points, end exclusive.

    Only matches of different kinds can overlap. Spans are sorted by start, then in ``RULES`` order, with ``random``
    (tokens scoring above ``threshold``) last. Null or empty text yields an empty array.

    An assignment's span covers only the value to redact. With ``whole_matches`` it starts at the keyword.
    """
    text = coalesce("text", lit(""))
    rule_spans = [
        _find_spans(text, rule, priority, lambda _: lit(True), whole_matches)
        for priority, rule in enumerate(RULES)
    ]
    rule_spans.append(
        _find_spans(
            text,
            RANDOM_STRING_RULE,
            len(RULES),
            lambda token: model.score(token) > threshold,
        )
    )
    return docs.withColumn(
        "secrets",
        transform(
            sort_array(concat(*rule_spans)),
            lambda span: struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        ),
    )


def redact_secrets(scanned_df: DataFrame, marker: str = "[SECRET]") -> DataFrame:
    """Replace ``secrets`` in ``text`` with ``marker``, merging overlapping or adjacent spans. Other text is kept."""
    text, secrets = col("text"), col("secrets")

    def redact_from_first_secret(utf32_text: Column) -> Column:
        def build_segment(max_end: Column, idx: Column) -> Column:
            next_start = get(secrets, idx + 1)["start"]
            gap = substring(
                utf32_text,
                4 * max_end + 1,
                coalesce(4 * (next_start - max_end), F.length(utf32_text)),
            )
            ends_merged_span = next_start.isNull() | (next_start > max_end)
            return when(
                ends_merged_span,
                decode(concat(encode(lit(marker), "UTF-32"), gap), "UTF-32"),
            )

        return array_join(
            transform(prefix_scan(secrets["end"], greatest), build_segment), ""
        )

    # UTF-32 is fixed-width, so each gap can be sliced by byte offset without scanning the preceding text.
    redacted = concat(
        left(text, secrets[0]["start"]),
        let(encode(text, "UTF-32"), redact_from_first_secret),
    )
    return scanned_df.withColumn(
        "text", when(size(secrets) > 0, redacted).otherwise(text)
    )


def _find_spans(
    text: Column,
    rule: SecretRule,
    priority: int,
    predicate: Callable[[Column], Column],
    full_match: bool = False,
) -> Column:
    """Return a rule's secret spans. Spark exposes no match offsets, so they are derived from match and gap lengths."""

    def get_span_length(match: Column) -> Column:
        secret = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return when(
            (F.length(secret) >= rule.shortest) & predicate(secret),
            F.length(match if full_match else secret),
        )

    def build_spans(matches: Column, lengths: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
        )
        spans = zip_with(
            ends,
            lengths,
            lambda end, length: when(
                length > 0, struct(end - length, lit(priority), end, lit(rule.kind))
            ),
        )
        return when(
            array_max(lengths) > 0, array_compact(spans).cast(_SPANS_TYPE)
        ).otherwise(array())

    return let(
        regexp_extract_all(text, lit(rule.pattern), 0),
        lambda matches: let(
            transform(matches, get_span_length),
            lambda lengths: build_spans(matches, lengths),
        ),
    )


def _transition_indices(token: Column) -> Column:
    """Return each character's index in the transition table. Characters outside the alphabet reset the chain."""
    char_states = transform(
        split(token, ""), lambda char: instr(lit(_ALPHABET), char) * F.length(char)
    )

    def to_indices(states: Column) -> Column:
        return transform(
            states,
            lambda state, idx: when(
                state > 0,
                coalesce(get(states, idx - 1), lit(0)) * len(_ALPHABET) + state - 1,
            ),
        )

    return array_compact(let(char_states, to_indices))


def _fit_markov_chain(counts: Counter) -> list[float]:
    """Estimate transition probabilities from (previous state, next character) counts.

    Each probability is interpolated 50/50 with a character-class chain (lowercase, uppercase, digits, symbols).
    Without this smoothing, words with unseen character bigrams would be classified as random.
    """
    char_classes = [
        class_id for class_id, chars in enumerate(_CHAR_CLASSES) for _ in chars
    ]
    state_classes = [None, *char_classes]
    class_counts = Counter()
    for (state, char), count in counts.items():
        class_counts[state_classes[state], char_classes[char]] += count
    probs = []
    for state, prev_class in enumerate(state_classes):
        state_total = sum(counts[state, char] for char in range(len(_ALPHABET)))
        class_total = sum(
            class_counts[prev_class, next_class]
            for next_class in range(len(_CHAR_CLASSES))
        )
        for char, next_class in enumerate(char_classes):
            prior = (
                (class_counts[prev_class, next_class] + 1)
                / (class_total + len(_CHAR_CLASSES))
                / len(_CHAR_CLASSES[next_class])
            )
            probs.append(
                ((counts[state, char] + prior) / (state_total + 1) + prior) / 2
            )
    return probs


def _generate_identifier(words: Column) -> Column:
    """Build an identifier from three words in a common format, such as snake_case, camelCase, a path or numbered."""
    digits = pmod(xxhash64(words), lit(10**12)).cast("string")
    capitalised = transform(words, lambda word: initcap(word))
    variants = array(
        array_join(words, ""),
        array_join(words, "_"),
        array_join(words, "-"),
        array_join(words, "/"),
        upper(array_join(words, "")),
        upper(array_join(words, "_")),
        array_join(capitalised, ""),
        concat(words[0], capitalised[1], capitalised[2]),
        concat(words[0], capitalised[1], right(digits, lit(2))),
        concat(words[0], right(digits, lit(1)), capitalised[1], capitalised[2]),
        concat_ws("_", words[0], words[1], digits),
    )
    return _choose_by_hash(variants, words, lit("spelling"))


def _random_string(seed: Column) -> Column:
    """Hash the seed into a 32-character hexadecimal, Base64 or alphanumeric string."""
    digest = sha2(seed.cast("string"), 384)
    base64 = F.base64(unhex(digest))
    alnum = translate(base64, "+/", "")
    encodings = array(
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        alnum,
        upper(alnum),
        lower(alnum),
    )
    return left(_choose_by_hash(encodings, seed), lit(32))


def _choose_by_hash(choices: Column, *keys: Column) -> Column:
    return let(choices, lambda items: items[pmod(F.hash(*keys), size(items))])
