"""The main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags.  The first pass decides
each block by itself: menus, notices, comments and the like go by the element
they stand in or by their share of linked text, and long blocks stay, whatever
their language.  Short blocks without a sign either way are decided in the
second pass, each like its nearest decided neighbours.  On a page with an
article or main element, its bounds decide instead: headings that are links
and lists of references belong to it like all its text, and outside of it only
long blocks with the stop words of running prose stay.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from offerloom.llm.rows import add_computed

#: Frequent function words of written English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    """
    a about after all also an and are as at be because been but by can could for from had has have he her his how i if in into is it
    its more not of on one or other she so some than that the their them then there these they this to was we were what when which
    who will with would you your
    als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat ich im ist mit nach nicht noch
    nur oder sein sich sie sind so über um und von vor war wie wird zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils la le les leur mais ne nous on ont ou par pas plus pour que qui sa
    se ses son sont sur un une vous à été
    al como con del el ella en entre era es esta este ha la las lo los más me muy no nos o para pero por que se ser si sin sobre su
    sus también te un una y ya
    anche che chi ci come con da dal della delle di e gli i il in io la le ma nel non per più questo se si sono un una
    ao as com da das do dos e ela ele em essa foi mais mas na não no nos os ou para pelo por quando que seu sua um uma
    aan bij dan dat de die dit een en er het hij ik in is maar met naar niet nog of om ook op te tot uit van voor was wat we ze zijn
    """.split()
)

#: Elements whose text is never shown as text.
UNSEEN = frozenset(
    "script style noscript template head title svg math iframe object audio video canvas button select textarea label".split()
)
#: Elements around menus, footers, sidebars and forms.
AROUND = frozenset("nav footer aside form menu dialog fieldset".split())
#: Elements that start and end a block.
BLOCKS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the next of their kind, or the end of what holds them, closes.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
#: Names in class, id and role of what stands around an article; ``has-sidebar`` and the like name a layout.
ASIDE_NAMES = re.compile(
    r"(?:^|\s)(?!has-|no-|with-|without-)(?:\S*[_-])?(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|comment-?list|consent|contentinfo|cookies?|copyright|disqus|footer|gdpr|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|search|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|subscription|toolbar|widget)(?:$|[\s_-])",
    re.I,
)

LINKED_SHARE, LONG_CHARS, STOP_SHARE = 0.4, 70, 0.15
WORD = re.compile(r"[^\W\d_]+")
SPACE = re.compile(r"\s+")


class _Blocks(HTMLParser):
    """Collects (text, linked characters, stands aside, stands in an article) of each block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool]] = []  # tag, unseen, aside, article
        self.places: dict[str, list[int]] = {}  # where each tag is open, outermost first
        self.block_places: list[int] = []
        self.blocks: list[tuple[str, int, bool, bool]] = []
        self.parts: list[str] = []
        self.linked, self.links = 0, 0

    def _cut(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            _, _, aside, article = self.open[-1] if self.open else ("", False, False, False)
            self.blocks.append((text, self.linked, aside, article))
        self.parts, self.linked = [], 0

    def _close(self, place: int) -> None:
        """Close the open elements from ``place`` on."""
        for tag, *_ in self.open[place:]:
            self.places[tag].pop()
            self.links -= tag == "a"
        while self.block_places and self.block_places[-1] >= place:
            self.block_places.pop()
        del self.open[place:]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._cut()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in CLOSED_BY_NEXT and self.open and self.open[-1][0] == tag:
            self._close(len(self.open) - 1)
        _, unseen, aside, article = self.open[-1] if self.open else ("", False, False, False)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        named = tag not in ("html", "body") and bool(names and ASIDE_NAMES.search(names))
        unseen = unseen or tag in UNSEEN or (named and tag not in BLOCKS)
        aside = aside or named or tag in AROUND or (tag == "header" and not article)
        self.places.setdefault(tag, []).append(len(self.open))
        if tag in BLOCKS:
            self.block_places.append(len(self.open))
        self.open.append((tag, unseen, aside, article or tag in ("article", "main")))
        self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self._cut()
        places = self.places.get(tag)
        # an inline end tag closes nothing beyond its block
        if places and (tag in BLOCKS or not self.block_places or places[-1] > self.block_places[-1]):
            self._close(places[-1])

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)

    def close(self):
        super().close()
        self._cut()


def _is_prose(text: str) -> bool:
    found = WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in found) >= STOP_SHARE * len(found) > 0


def main_text(html: str | None) -> str:
    """Blocks of the main text in page order, joined by empty lines; empty if there are none."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    # what an element sets aside is no neighbour of the text around it
    blocks = [(text, linked, article) for text, linked, aside, article in page.blocks if not aside]
    within = any(article for _, _, article in blocks)
    decided: list[bool | None] = []
    for text, linked, article in blocks:
        if article:
            decided.append(True)
        elif linked > LINKED_SHARE * len(text):
            decided.append(False)
        elif len(text) >= LONG_CHARS and _is_prose(text):
            decided.append(True)
        elif within:
            decided.append(False)
        else:
            decided.append(True if len(text) >= LONG_CHARS else None)
    # distance to and label of the nearest decided block on each side
    sides = []
    for order in (range(len(decided)), range(len(decided) - 1, -1, -1)):
        near, side = None, {}
        for k in order:
            near = (0, decided[k]) if decided[k] is not None else near and (near[0] + 1, near[1])
            side[k] = near
        sides.append(side)
    kept = []
    for k, (text, _, _) in enumerate(blocks):
        neighbours = sorted((s[k] for s in sides if s[k]), key=lambda n: (n[0], not n[1]))
        if not neighbours or neighbours[0][1]:
            kept.append(text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of their ``html`` (null: empty)."""
    return add_computed(pages, ["html"], lambda: lambda html: [[main_text(h) for h in html]], "text string")
