"""A weighted grammar of abusive clauses, composed of five small transducers over word tags.

The insult and threat transducers retag the words that complete an attack as ``ATTACK``. The
target, negation and reported-speech transducers then add context features to each attack.
"""

from __future__ import annotations

from enum import IntEnum, auto
from functools import cache, reduce

from gaugelake.llm.screening.transducers import Arc, Transducer


class Tag(IntEnum):
    """A word's category in the grammar."""

    OTHER = 0
    INSULT = auto()
    SUSPECT = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    VIOLENCE = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    ATTACK = auto()


# Seed lexicon in English, German, French and Spanish. Training adds SUSPECT words to it.
# Words are runs of letters, so "don't" splits into "don" and "t", and "I'll" into "i" and "ll".
_WORDS = {
    Tag.INSULT: """
        asshole bastard bitch buffoon clown coward creep cretin degenerate dimwit disgusting dumb
        dumbass fool freak halfwit idiot idiotic idiots imbecile jackass jerk loser losers lowlife
        moron moronic morons nitwit pathetic scum scumbag slob stupid trash vermin vile worthless
        abschaum arschloch dummkopf mistkerl trottel versager vollidiot
        abruti connard connasse crétin imbécile ordure salaud
        cabrón escoria estúpida estúpido gilipollas idiota imbécil pendejo
    """,
    Tag.INTENSIFIER: """
        absolute bloody complete damn fucking such total utter
        verdammte verdammter espèce sale maldita maldito pedazo
    """,
    Tag.INTENT: """
        deserve deserves going gonna hope ll shall should will
        werde werden allons vais vamos voy
    """,
    Tag.VIOLENCE: """
        beat burn destroy die hang hurt kill murder punch shoot stab strangle
        töten umbringen verprügeln frapper tuer golpear matar matarte
    """,
    Tag.TARGET: """
        you your yourself yourselves
        dein deine dich dir du euch te toi tu vous eres tú usted ustedes
    """,
    Tag.NEGATION: """
        hardly neither never no nobody nor not t
        kein keine nicht nie niemals jamais pas jamás nunca
    """,
    Tag.REPORT: """
        according accused alleged called claimed claims quoted reported said says shouted wrote
        nannte sagte schrieb dit écrit selon dijo escribió llamó según
    """,
}
LEXICON = {
    word.encode(): tag for tag, words in _WORDS.items() for word in words.split()
}

# Each feature's contribution to the log odds that a clause is toxic, before training.
PRIOR_WEIGHTS = {
    "clause": -3.0,
    "insult": 2.8,
    "intensified": 0.8,
    "threat": 2.5,
    "targeted": 2.2,
    "negated": -4.0,
    "reported": -3.5,
    "isolated": 0.0,
}
# Maximum distance, in words, at which an intent, target or negation word applies to an attack.
_CONTEXT_WINDOW = 4


@cache
def grammar() -> Transducer:
    """Compose the five transducers into one."""
    rules = (
        (_insult_transition, False),
        (_threat_transition, 0),
        (_target_transition, (0, 0)),
        (_negation_transition, 0),
        (_report, False),
    )
    transducers = (
        Transducer.from_rule(rule, start_state, len(Tag)) for rule, start_state in rules
    )
    return reduce(Transducer.compose, transducers)


def _insult_transition(intensified: bool, tag: int) -> Arc:
    """Tag insulting words as attacks. Each SUSPECT word has its own weight, kept in the lexicon."""
    if tag in (Tag.INSULT, Tag.SUSPECT):
        features = ("insult",) * (tag == Tag.INSULT) + ("intensified",) * intensified
        return Arc(False, Tag.ATTACK, features)
    return Arc(tag == Tag.INTENSIFIER, tag)


def _threat_transition(reach: int, tag: int) -> Arc:
    """Tag a VIOLENCE word as an attack only within the context window after an INTENT word."""
    if tag == Tag.VIOLENCE and reach:
        return Arc(0, Tag.ATTACK, ("threat",))
    return Arc(_CONTEXT_WINDOW if tag == Tag.INTENT else _decrement_window(reach), tag)


def _target_transition(state: tuple[int, int], tag: int) -> Arc:
    """Mark an attack as targeted if a second-person word is within the window on either side."""
    target_window, attack_window = state
    if tag == Tag.TARGET:
        return Arc((_CONTEXT_WINDOW, 0), tag, ("targeted",) * bool(attack_window))
    if tag == Tag.ATTACK:
        return (
            Arc((0, 0), tag, ("targeted",))
            if target_window
            else Arc((0, _CONTEXT_WINDOW), tag)
        )
    return Arc(
        (_decrement_window(target_window), _decrement_window(attack_window)), tag
    )


def _negation_transition(reach: int, tag: int) -> Arc:
    """Mark an attack as negated if it is within the context window after a negation."""
    features = ("negated",) * (tag == Tag.ATTACK and reach > 0)
    return Arc(
        _CONTEXT_WINDOW if tag == Tag.NEGATION else _decrement_window(reach),
        tag,
        features,
    )


def _report(reporting: bool, tag: int) -> Arc:
    """Mark every attack after a reporting verb in the same clause as reported speech."""
    features = ("reported",) * (tag == Tag.ATTACK and reporting)
    return Arc(reporting or tag == Tag.REPORT, tag, features)


def _decrement_window(reach: int) -> int:
    return max(reach - 1, 0)
