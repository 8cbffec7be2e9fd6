"""Insults and threats in English, German, French and Spanish.

Insults are listed as stems, which are matched with the endings that their
language gives them.  Words that are ordinary in another of the languages,
such as French "con" or "retard", are left out, as every text is searched for
all of them.
"""

from __future__ import annotations

import re
import unicodedata

ENDINGS = {
    "en": ["", "s", "es", "ish", "ic", "ly", "ness", "er", "est"],
    "de": ["", "e", "en", "er", "em", "es", "s", "n", "in", "innen"],
    "fr": ["", "e", "s", "es"],
    "es": ["", "a", "s", "es", "as"],
    "es_o": ["o", "a", "os", "as"],
}


def _forms(**stems: str) -> frozenset[str]:
    """Every stem with every ending of its language, also as written without accents."""
    forms = {stem + end for lang, own in stems.items() for stem in own.split() for end in ENDINGS[lang]}
    plain = {"".join(c for c in unicodedata.normalize("NFD", w) if not unicodedata.combining(c)) for w in forms}
    return frozenset(forms | plain)


NAME_CALLING = _forms(
    en="idiot moron clown loser scum scumbag imbecile fool jerk dumbass jackass asshole arsehole bastard bitch cretin "
    "dimwit halfwit nitwit numbskull bonehead simpleton lowlife douchebag dickhead motherfucker wanker twat cunt whore "
    "slut coward",
    de="idiot vollidiot trottel volldepp deppen dummkopf dummköpf schwachkopf schwachköpf hohlkopf hohlköpf blödmann "
    "blödmänn arschloch arschlöch wichser hurensohn hurensöhn drecksack dreckskerl missgeburt schlampe versager "
    "abschaum feigling",
    fr="idiot imbécile crétin abruti connard connasse salaud salope salopard enculé bouffon débile racaille pétasse "
    "enfoiré pute",
    es="imbécil imbécile cabrón cabron maricón maricon escoria perdedor",
    es_o="idiot payas gilipoll pendej put tarad cretin bastard malnacid",
)
CONTEMPT = _forms(
    en="worthless pathetic pathetical stupid stupidity trash garbage dumb brainless braindead retarded moronic "
    "despicable contemptible",
    de="wertlos erbärmlich dumm dümmer dümmst blöd bloed bescheuert hirnlos bekloppt dämlich jämmerlich armselig nichtsnutz",
    fr="stupide pathétique minable méprisable",
    es="despreciable",
    es_o="estúpid patétic tont descerebrad",
)
DISGUST = _forms(
    en="disgusting disgust trash scum filth filthy pathetic repulsive revolting vile",
    de="widerlich ekelhaft eklig abschaum dreckig abscheulich",
    fr="dégoûtant répugnant immonde racaille",
    es="repugnante escoria",
    es_o="asqueros inmund",
)
INSULTS = NAME_CALLING | CONTEMPT | DISGUST

# A threat is only looked for in texts with one of these words, or with "die" (a German article) and one of the others.
_VERBS = frozenset(
    "kill murder shoot stab strangle rape hang kys hunt slit beat break burn "
    "bring bringe töte töten umbringen erschieße erschießen verrecke verreck stirb schlag schlage "
    "tuer tuerai tue crever mourir buter égorger casser "
    "matar matarte mataros mato mataré muérete mueras romper reventar".split()
)
_BEFORE_DIE = frozenset("you go hope deserve deserves".split())
_THREAT = re.compile(
    r" (?:"
    r"(?:ll|will|gonna|going to|want to|wanna|should|must) (?:kill|murder|shoot|stab|strangle|rape|hang) (?:you|u|yourself|yourselves)"
    r"|(?:kill|hang|shoot) (?:yourself|yourselves|urself)|kys|hunt you down|slit your throat|beat you up"
    r"|(?:break|burn) your (?:neck|legs|bones|face|house)"
    r"|go (?:and )?die|hope (?:you|they|he|she) (?:all )?dies?|deserves? to die|you (?:re |are )?(?:all )?(?:going to|gonna) die"
    r"|bringe? (?:ich )?(?:dich|euch) (?:alle )?um|(?:dich|euch) (?:alle )?(?:umbringen|töten|erschießen)"
    r"|(?:töte|erschieße) (?:ich )?(?:dich|euch)|verrecke?|stirb (?:doch|endlich|du)"
    r"|schlage? (?:ich )?(?:dich|euch) (?:alle )?(?:tot|zusammen)"
    r"|(?:te|vous) (?:tous )?(?:tuer|tuerai|buter|égorger|crever)|je (?:te|vous) tue|(?:va|vas|allez) (?:tous )?(?:crever|mourir)"
    r"|(?:te|vous) casser la (?:gueule|figure)"
    r"|(?:te|os) (?:voy|vamos) a (?:matar|romper|reventar)|(?:voy|vamos) a matar(?:te|os)"
    r"|(?:te|os) (?:mato|mataré)|muérete|(?:ojalá|espero que) (?:te )?mueras"
    r") "
)


def threatens(words: list[str], distinct: set[str]) -> bool:
    """Whether the words of a text, in lower case and in order, hold a threat or a wish for someone's death."""
    possible = not distinct.isdisjoint(_VERBS) or ("die" in distinct and not distinct.isdisjoint(_BEFORE_DIE))
    return possible and _THREAT.search(f" {' '.join(words)} ") is not None
