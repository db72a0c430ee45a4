"""Rule-based text annotation as Spark column expressions.

Every step works on arrays inside one row, so enrichment is a narrow
projection: no shuffle, no Python worker, and the same expressions run in
batch and streaming plans.  The steps are

1. sentences   cut after a run of ``.``, ``!`` or ``?`` followed by white space
2. tokens      URLs, then mentions and hashtags, then words (``don't`` whole)
3. tags        Penn Treebank tags from a closed-class table and suffix rules
4. lemmas      lower-case dictionary forms from an irregular table and rules
5. sentiment   lexicon polarity with negation, classed 0 (very negative)
               through 2 (neutral) to 4 (very positive)

The tags, lemmas and classes approximate what trained models give; they are
deterministic, so equal texts always get equal annotations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geomood.functions import lexicon

WHITE = "[ \\t\\n\\r\\f]"
SENTENCE_BREAK = f"(?<=[.!?]){WHITE}+"
EDGE_WHITE = f"^{WHITE}+|{WHITE}+$"

# URLs, then mentions and hashtags, then words with inner apostrophes or
# hyphens; the leftmost match wins, alternatives tried in this order.
TOKEN_PATTERN = (r"https?://[^\s]+|[@#][\p{L}\p{N}_]+"
                 r"|[\p{L}\p{N}]+(?:['’-][\p{L}\p{N}]+)*")

# HTML entities a feed leaves in post text, decoded before tokenising.
ENTITIES = [("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"')]


def sentences(text: Column) -> Column:
    """The trimmed, non-empty sentences of a text; empty for null text."""
    pieces = F.split(F.coalesce(text, F.lit("")), SENTENCE_BREAK)
    trimmed = F.transform(pieces, lambda p: F.regexp_replace(p, EDGE_WHITE, ""))
    return F.filter(trimmed, lambda p: p != "")


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units, as a JVM string counts it."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")


def unescape_entities(s: Column) -> Column:
    for entity, char in ENTITIES:
        s = F.replace(s, F.lit(entity), F.lit(char))
    return s


def tokens(sentence: Column) -> Column:
    """The tokens of one sentence, case kept."""
    return F.regexp_extract_all(unescape_entities(sentence), F.lit(TOKEN_PATTERN), 0)


def _is_url(token: Column) -> Column:
    return token.startswith("http://") | token.startswith("https://")


def _is_special(token: Column) -> Column:
    return token.startswith("@") | token.startswith("#") | _is_url(token)


def _grouped(mapping: dict[str, str]) -> list[tuple[str, list[str]]]:
    """Invert word -> value into value -> words, for hash-set membership tests."""
    groups: dict[str, list[str]] = {}
    for word, value in sorted(mapping.items()):
        groups.setdefault(value, []).append(word)
    return sorted(groups.items())


def _lookup(low: Column, mapping: dict) -> Column:
    """``mapping[low]`` or null.

    One hash-set test over all keys gates a chain of per-value tests, so a
    word outside the table costs a single lookup.
    """
    out = None
    for value, words in _grouped(mapping):
        cond = low.isin(*words)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return F.when(low.isin(*sorted(mapping)), out)


def tag(token: Column, low: Column, index: Column) -> Column:
    """Penn Treebank tag of a token (and its lower case) at a 0-based position."""
    n = F.length(low)
    closed = _lookup(low, lexicon.CLOSED_CLASS_TAGS)
    by_shape = (
        F.when(low.endswith("ly") & (n > 3), "RB")
        .when(low.endswith("ing") & (n > 4), "VBG")
        .when(low.endswith("ed") & (n > 3), "VBD")
        .when(low.rlike("(ous|ful|ive|able|ible|less|ish|ic|al)$") & (n > 4), "JJ")
        .when(low.rlike("[^su]s$") & (n > 3) & ~low.contains("'"),
              F.when(token.rlike(r"^\p{Lu}") & (index > 0), "NNPS").otherwise("NNS"))
        .when(token.rlike(r"^\p{Lu}") & (index > 0), "NNP")
        .otherwise("NN"))
    return (
        F.when(_is_url(token), "NN")
        .when(token.startswith("@"), "NNP")
        .when(token.startswith("#"), "NN")
        .when(token.rlike(r"^\p{N}+$"), "CD")
        .otherwise(F.coalesce(closed, by_shape)))


def _restore_e(stem: Column) -> Column:
    """Add back a silent ``e`` removed with a suffix (closed, cycling, hated)."""
    return F.when(stem.rlike("([vzc]|[^n]g|[aeiou]s|at|[bcdfgkpstz]l)$"),
                  F.concat(stem, F.lit("e"))).otherwise(stem)


def _strip_suffix(low: Column, suffix: str) -> Column:
    stem = F.regexp_replace(low, suffix + "$", "")
    undoubled = F.regexp_replace(stem, "([bdgkmnprt])\\1$", "$1")
    return F.when(stem.rlike("([bdgkmnprt])\\1$"), undoubled).otherwise(_restore_e(stem))


def _singular(low: Column) -> Column:
    return (F.when(low.rlike("ies$") & (F.length(low) > 4), F.regexp_replace(low, "ies$", "y"))
            .when(low.rlike("(ch|sh|x|z|ss)es$"), F.regexp_replace(low, "es$", ""))
            .when(low.rlike("[^s]s$"), F.regexp_replace(low, "s$", ""))
            .otherwise(low))


def look_up_form(token: Column) -> Column:
    """Lower case with a plain apostrophe, as the word lists are written."""
    return F.translate(F.lower(token), "’", "'")


def lemma(token: Column, token_tag: Column, low: Column | None = None) -> Column:
    """Lower-case dictionary form of a token given its tag."""
    low = look_up_form(token) if low is None else low
    irregular = _lookup(low, lexicon.IRREGULAR_LEMMAS)
    verb_past = token_tag.isin("VBD", "VBN")
    by_rule = (
        F.when(token_tag.isin("NNS", "NNPS", "VBZ"), _singular(low))
        .when(verb_past & low.endswith("ied") & (F.length(low) > 4),
              F.regexp_replace(low, "ied$", "y"))
        .when(verb_past & low.endswith("eed"), F.regexp_replace(low, "d$", ""))
        .when(verb_past & low.endswith("ed"), _strip_suffix(low, "ed"))
        .when((token_tag == "VBG") & low.endswith("ing") & (F.length(low) > 4),
              _strip_suffix(low, "ing"))
        .otherwise(low))
    return F.when(_is_special(token), low).otherwise(F.coalesce(irregular, by_rule))


def content_lemma(token: Column, low: Column) -> Column:
    """Lemma of a content word without computing its tag.

    Gives what ``lemma(token, tag(token, low, i), low)`` gives for content
    words: only the rule a tag selects matters, and the suffix tests that
    produce the tag select the same rule here.  Closed-class content words
    are irregular forms or their own lemma.
    """
    n = F.length(low)
    by_shape = (
        F.when(low.endswith("ly") & (n > 3), low)
        .when(low.endswith("ing") & (n > 4), _strip_suffix(low, "ing"))
        .when(low.endswith("ied") & (n > 4), F.regexp_replace(low, "ied$", "y"))
        .when(low.endswith("eed") & (n > 3), F.regexp_replace(low, "d$", ""))
        .when(low.endswith("ed") & (n > 3), _strip_suffix(low, "ed"))
        .when(low.rlike("[^su]s$") & (n > 3) & ~low.contains("'"), _singular(low))
        .otherwise(low))
    closed = F.when(low.isin(*_CLOSED_CONTENT), low)
    return F.when(_is_special(token), low).otherwise(
        F.coalesce(_lookup(low, lexicon.IRREGULAR_LEMMAS), closed, by_shape))


_CLOSED_CONTENT = sorted(w for w, t in lexicon.CLOSED_CLASS_TAGS.items()
                         if t in lexicon.CONTENT_TAGS)


def is_content_tag(token_tag: Column) -> Column:
    return token_tag.isin(*lexicon.CONTENT_TAGS)


def is_content_token(token: Column, low: Column) -> Column:
    """Same answer as ``is_content_tag(tag(...))`` without computing the tag.

    Only closed-class words and numbers get non-content tags; URLs,
    mentions and hashtags are nouns, and every suffix rule gives a content
    tag.
    """
    return _is_special(token) | (~token.rlike(r"^\p{N}+$") & ~low.isin(*lexicon.NON_CONTENT_WORDS))


def sentence_class(low_tokens: Column) -> Column:
    """Sentiment class 0..4 of a sentence from its lower-case tokens.

    Word polarities are summed over all tokens; a polarity is flipped when a
    negator occurs among the three tokens before it.  The class is
    ``2 + clamp(sum, -2, 2)``.
    """
    span = lexicon.NEGATION_SPAN
    polarity = {w: str(v) for w, v in lexicon.POLARITY.items()}

    def scored(word: Column, i: Column) -> Column:
        window = F.slice(low_tokens, F.greatest(i - (span - 1), F.lit(1)), F.least(i, F.lit(span)))
        negated = F.exists(window, lambda w: w.isin(*lexicon.NEGATORS))
        weight = F.coalesce(_lookup(word, polarity).cast("int"), F.lit(0))
        return F.when(negated, -weight).otherwise(weight)

    total = F.aggregate(F.transform(low_tokens, scored), F.lit(0), lambda acc, x: acc + x)
    return (F.lit(2) + F.greatest(F.lit(-2), F.least(F.lit(2), total))).cast("int")


def annotate(text: Column) -> Column:
    """Per-sentence parts of a text.

    ``array<struct<sentence, length, tokens: array<string>, low: array<string>>>``
    with ``length`` in UTF-16 units.  Lemmas and classes are derived from
    this in a following projection so that the array is built once, and
    ``low`` from tokens already extracted.
    """
    split = F.transform(sentences(text), lambda s: F.struct(
        s.alias("sentence"), utf16_length(s).alias("length"), tokens(s).alias("tokens")))
    return F.transform(split, lambda s: F.struct(
        s["sentence"].alias("sentence"), s["length"].alias("length"), s["tokens"].alias("tokens"),
        F.transform(s["tokens"], look_up_form).alias("low")))


def content_lemmas(annotation: Column) -> Column:
    """Distinct lemmas of the content words of all sentences, sorted by code point."""
    def sentence_lemmas(s: Column) -> Column:
        words = F.arrays_zip(s["tokens"].alias("token"), s["low"].alias("low"))
        content = F.filter(words, lambda w: is_content_token(w["token"], w["low"]))
        return F.transform(content, lambda w: content_lemma(w["token"], w["low"]))

    return F.array_sort(F.array_distinct(F.flatten(F.transform(annotation, sentence_lemmas))))


def sentence_classes(annotation: Column) -> Column:
    """``array<struct<length, neg_index, class>>`` for each sentence."""
    return F.transform(annotation, lambda s, i: F.struct(
        s["length"].alias("length"), (-i).alias("neg_index"),
        sentence_class(s["low"]).alias("class")))


def longest_sentence_class(classes: Column) -> Column:
    """Class of the longest sentence, the earliest on ties; 0.0 without sentences."""
    best = F.array_max(classes)
    return F.coalesce(best["class"].cast("double"), F.lit(0.0))
