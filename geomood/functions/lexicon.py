"""Word lists for the rule-based annotator.

These lists are this package's own: a small closed-class tag table, a table
of irregular word forms and a polarity lexicon.  They stand in for trained
language models; callers with a model can replace the sentiment step (see
``geomood.operators.corpus.score_sentences_with``).
"""

from __future__ import annotations

# Penn Treebank tags of closed-class words and frequent irregular forms,
# keyed by the lower-case word.
CLOSED_CLASS_TAGS: dict[str, str] = {}


def _tag(tag: str, words: str) -> None:
    for word in words.split():
        CLOSED_CLASS_TAGS[word] = tag


_tag("DT", "the a an this that these those every each another either neither "
           "some any no all both many few fewer fewest several much enough certain "
           "that's that'll that'd")
_tag("PDT", "such half")
_tag("PRP", "i you he she it we they me him her us them myself yourself himself "
            "herself itself ourselves themselves mine yours hers ours theirs "
            "i'm you're he's she's it's we're they're i've you've we've they've "
            "i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd it'll it'd "
            "oneself y'all let's none anybody anyone anything everybody everyone everything "
            "nobody nothing somebody someone something")
_tag("PRP$", "my your his its our their")
_tag("IN", "in on at of for with from by about into over under after before near "
           "through during without between against among than like since until "
           "upon across behind beside beyond inside outside toward towards via "
           "within along around although because though if whether while unless "
           "aboard above alongside amid amidst amongst as atop below beneath besides circa "
           "concerning despite except excluding including notwithstanding onto past per "
           "regarding throughout till underneath unlike unto versus whereas")
_tag("CC", "and or but nor yet plus")
_tag("TO", "to")
_tag("MD", "can could will would shall should may might must can't cannot couldn't "
           "won't wouldn't shouldn't mustn't")
_tag("WP", "what who whom whoever whomever whatever who's who'll who'd what's what'll")
_tag("WP$", "whose")
_tag("WDT", "which whichever")
_tag("WRB", "when where why how wherever whenever")
_tag("EX", "there there's there'll")
_tag("UH", "oh wow yes yeah hey lol ok okay omg hmm ugh yay please thanks hello hi")
_tag("RP", "up out off down away back")
_tag("RB", "not n't never very too also just still always often again soon now then "
           "here already ever even only really quite almost later yesterday today "
           "tonight tomorrow so well maybe perhaps sometimes usually rather once "
           "twice ago together instead else anyway")
_tag("RBR", "more less")
_tag("RBS", "most least")
_tag("JJR", "better worse bigger smaller colder hotter warmer wetter longer shorter "
            "older newer faster slower")
_tag("JJS", "best worst biggest smallest coldest hottest warmest wettest longest "
            "shortest oldest newest fastest slowest busiest")
_tag("CD", "one two three four five six seven eight nine ten hundred thousand million")
_tag("VB", "be")
_tag("VBZ", "is has does isn't hasn't doesn't")
_tag("VBP", "am are have do aren't haven't don't")
_tag("VBD", "was were had did wasn't weren't hadn't didn't went came saw got made "
            "took gave found told felt left thought bought brought kept began ran "
            "sat stood lost heard met paid sent spent won wore wrote drove ate fell "
            "grew knew held rode said")
_tag("VBN", "been done gone seen taken given known written eaten fallen driven "
            "grown ridden worn")
_tag("VBG", "being having doing")
_tag("NN", "morning evening building thing "
           "spring king ring wing ceiling wedding meeting painting feeling "
           "speed need seed feed weed bed shed red")

# Lemmas of irregular forms, keyed by the lower-case word.
IRREGULAR_LEMMAS: dict[str, str] = {
    "am": "be", "is": "be", "are": "be", "was": "be", "were": "be", "been": "be",
    "being": "be", "isn't": "be", "aren't": "be", "wasn't": "be", "weren't": "be",
    "has": "have", "had": "have", "having": "have", "hasn't": "have",
    "haven't": "have", "hadn't": "have",
    "does": "do", "did": "do", "done": "do", "doing": "do", "doesn't": "do",
    "didn't": "do", "don't": "do",
    "went": "go", "gone": "go", "goes": "go", "came": "come", "saw": "see",
    "seen": "see", "got": "get", "made": "make", "took": "take", "taken": "take",
    "gave": "give", "given": "give", "found": "find", "told": "tell", "felt": "feel",
    "left": "leave", "thought": "think", "bought": "buy", "brought": "bring",
    "kept": "keep", "began": "begin", "ran": "run", "sat": "sit", "stood": "stand",
    "lost": "lose", "heard": "hear", "met": "meet", "paid": "pay", "sent": "send",
    "spent": "spend", "won": "win", "wore": "wear", "worn": "wear", "wrote": "write",
    "written": "write", "drove": "drive", "driven": "drive", "ate": "eat",
    "eaten": "eat", "fell": "fall", "fallen": "fall", "grew": "grow", "grown": "grow",
    "knew": "know", "known": "know", "held": "hold", "rode": "ride", "ridden": "ride",
    "said": "say", "making": "make", "taking": "take", "coming": "come",
    "giving": "give", "living": "live", "loving": "love",
    "children": "child", "men": "man", "women": "woman", "feet": "foot",
    "teeth": "tooth", "mice": "mouse", "geese": "goose",
}

# Polarity of sentiment-bearing words: +2 and -2 for strong words.
POLARITY: dict[str, int] = {}


def _polarity(weight: int, words: str) -> None:
    for word in words.split():
        POLARITY[word] = weight


_polarity(2, "love loved loves lovely wonderful amazing awesome fantastic excellent "
             "perfect beautiful brilliant best gorgeous delightful superb stunning "
             "magnificent thrilled")
_polarity(1, "good great nice happy glad fun enjoy enjoyed enjoying liked likes better "
             "pleasant warm sunny fine cool calm fresh friendly win won winning "
             "favourite favorite thanks thank excited exciting relaxing "
             "peaceful smile smiling sweet lucky kind pretty")
_polarity(-1, "bad sad sick cold wet late delayed slow crowded busy boring tired "
              "annoying annoyed angry worse lost lose losing broken problem "
              "problems pain hurt sorry miss missed stuck noisy dirty ugly poor "
              "wrong fail failed unhappy upset worried afraid")
_polarity(-2, "hate hated hates awful terrible horrible worst disgusting dreadful "
              "miserable furious disaster pathetic nightmare")

# Words that flip the polarity of the next three tokens.
NEGATORS = ("not n't no never none nobody nothing neither nor without cannot "
            "can't won't don't doesn't didn't isn't wasn't aren't weren't "
            "couldn't wouldn't shouldn't haven't hasn't hadn't ain't").split()

NEGATION_SPAN = 3

# Tags of content words: nouns, verbs, adjectives, plain adverbs, particles,
# foreign words and wh-adverbs.  Comparative and superlative adverbs (RBR,
# RBS) are left out.
CONTENT_TAGS = ["FW", "JJ", "JJR", "JJS", "NN", "NNS", "NNP", "NNPS", "RB", "RP",
                "VB", "VBD", "VBG", "VBN", "VBP", "VBZ", "WRB"]

# Closed-class words whose tag is not a content tag.
NON_CONTENT_WORDS = sorted(w for w, t in CLOSED_CLASS_TAGS.items() if t not in CONTENT_TAGS)

# The 45 tags of the Penn Treebank tag set.
PENN_TAGS = ["CC", "CD", "DT", "EX", "FW", "IN", "JJ", "JJR", "JJS", "LS", "MD",
             "NN", "NNS", "NNP", "NNPS", "PDT", "POS", "PRP", "PRP$", "RB", "RBR",
             "RBS", "RP", "SYM", "TO", "UH", "VB", "VBD", "VBG", "VBN", "VBP",
             "VBZ", "WDT", "WP", "WP$", "WRB", "#", "$", "''", "``", "(", ")", ",",
             ".", ":"]
