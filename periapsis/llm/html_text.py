"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Each node's density is its characters per tag, adjusted for links. The container with the highest sum of
child densities is selected as content. The minimum density on its path to the body is the threshold
other branches must meet to contribute their own best block. Elements marked up as boilerplate
(menus, ads, comments, etc.) are counted as tags without text.
"""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html import unescape
from itertools import groupby
from math import e, log

from pyspark.sql import DataFrame

from periapsis.llm.frames import as_valid_text, with_computed_columns

# Tag categories: void elements, text blocks, containers of other blocks, and boilerplate.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = set(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
_CONTAINER_TAGS = set(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup main menu nav "
    "ol section table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer header menu nav object select svg template".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | {"hr"}

# The open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that indicate boilerplate, and keywords that mark a header as part of the article.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing side sidebar signup "
    "social sponsor sponsored subscribe topbar widget".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?
      | (?P<text>.[^<]*+)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9]{9})")


@dataclass(slots=True, eq=False)
class Node:
    """An HTML element with counts aggregated over its subtree."""

    tag: str
    parent: "Node | None"
    in_link: bool = False
    is_furniture: bool = False
    has_headline: bool = False
    characters: int = 0
    link_characters: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    peak: "Node | None" = None


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column containing the main text of `html`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. Null, empty and boilerplate-only pages produce ''. Malformed markup is repaired much as in a browser,
    with no depth or length limit. Density ties go to the first container. Rows are processed independently,
    including duplicates, and empty input produces an empty result.
    An existing `text` column is replaced; other columns are preserved.
    """
    return with_computed_columns(
        pages,
        as_valid_text("html"),
        lambda batch: [list(map(main_text, batch.to_pylist()))],
        "text string",
    )


def main_text(html: str) -> str:
    nodes, texts = _parse_html(html)
    _compute_densities(nodes)
    content_roots = _select_content_roots(nodes)
    content_nodes = set()
    for node in nodes:
        is_link_list = (
            node.tag in _CONTAINER_TAGS
            and node.link_tags > 2
            and node.link_characters > 0.9 * node.characters
        )
        if (
            (node in content_roots or node.parent in content_nodes)
            and not node.is_furniture
            and not is_link_list
        ):
            content_nodes.add(node)
    runs = groupby(
        (text for text in texts if text[1] in content_nodes), key=lambda text: text[0]
    )
    blocks = (" ".join("".join(text for _, _, text in run).split()) for _, run in runs)
    return "\n\n".join(filter(None, blocks))


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that penalizes links. Zero denominators are treated as 1."""
    if not node.characters:
        return 0.0
    text_density = node.characters / max(node.tags, 1)
    link_penalty = (
        node.characters
        / max(node.characters - node.link_characters, 1)
        * node.link_characters
    )
    base = log(link_penalty + page_link_ratio * node.characters + e)
    inverse_link_ratio = (
        node.characters
        / max(node.link_characters, 1)
        * max(node.tags, 1)
        / max(node.link_tags, 1)
    )
    return text_density * log(inverse_link_ratio, base)


def _parse_html(html: str) -> tuple[list[Node], list[tuple[int, Node, str]]]:
    """Return the nodes in document order (body first) and the text fragments as (block id, node, text) tuples."""
    nodes, texts, block_id = [Node("body", None)], [], 0
    stack, block_stack, open_tags = nodes[:], nodes[:], Counter()

    def close_tag(tag: str) -> None:
        nonlocal block_id
        while open_tags[tag]:
            node = stack.pop()
            open_tags[node.tag] -= 1
            if node is block_stack[-1]:
                block_id += 1
                block_stack.pop()
            if node.tag == tag:
                return

    for _, closing, tag, attributes, text in map(
        re.Match.groups, _MARKUP.finditer(html)
    ):
        tag = tag and tag.lower()
        if text or tag == "br":
            text = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", text))
                if text and "&" in text
                else text or " "
            )
            texts.append((block_id, stack[-1], text))
            stack[-1].characters += len(text.strip())
        elif closing:
            close_tag(tag)
        elif tag not in (None, "html", "head", "body"):
            while tag in _BLOCK_TAGS and (
                block_stack[-1].tag == "p"
                or block_stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                close_tag(block_stack[-1].tag)
            if tag == "a":
                close_tag(tag)
            is_boilerplate = _is_boilerplate(tag, attributes, open_tags["article"] > 0)
            nodes.append(
                Node(
                    tag,
                    stack[-1],
                    tag == "a" or open_tags["a"] > 0,
                    is_boilerplate,
                    tag in ("h1", "main"),
                )
            )
            block_id += tag in _BLOCK_TAGS
            if tag not in _VOID_TAGS and not (
                attributes.endswith("/") and (tag == "svg" or open_tags["svg"])
            ):
                stack.append(nodes[-1])
                open_tags[tag] += 1
                if tag in _BLOCK_TAGS:
                    block_stack.append(nodes[-1])
    return nodes, texts


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    if "hidden" in attrs or "display:none" in attrs.get("style", "").lower().replace(
        " ", ""
    ):
        return True
    names = (
        " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        if attrs and tag in _BLOCK_TAGS
        else ""
    )
    words = {tag, *map(str.lower, _NAME_PART.findall(names))}
    if in_article or words & _ARTICLE_WORDS:
        words.discard("header")
    return (
        tag == "form"
        or tag in words & _BOILERPLATE_TAGS
        or bool(words & _BOILERPLATE_WORDS)
    )


def _compute_densities(nodes: list[Node]) -> None:
    """Aggregate counts and densities bottom-up, setting `peak` to each subtree's highest `density_sum` container."""
    subtree_chars = {node: node.characters for node in nodes}
    for node in reversed(nodes[1:]):
        subtree_chars[node.parent] += subtree_chars[node]
    page_chars = max(subtree_chars[nodes[0]], 1)
    page_link_chars = sum(node.characters for node in nodes if node.in_link)
    page_link_ratio = max(page_link_chars, 1) / page_chars
    for node in nodes:
        node.link_characters = node.characters * node.in_link
        # Treat a node's direct text as an additional child.
        node.density_sum = (
            composite_density(node, page_link_ratio)
            if node.tag not in _PARAGRAPH_TAGS
            else 0.0
        )
    for node in reversed(nodes):
        # Avoid boilerplate false positives: a form or a class such as "has-sidebar" can wrap the whole article.
        if (
            node.has_headline
            and node.tags > 1
            and node.tag not in _BOILERPLATE_TAGS
            and 2 * subtree_chars[node] > page_chars
        ):
            node.is_furniture = False
        is_container = node.tag in _CONTAINER_TAGS or not node.parent
        if is_container and (
            not node.peak or node.density_sum >= node.peak.density_sum
        ):
            node.peak = node
        node.density = composite_density(node, page_link_ratio)
        if parent := node.parent:
            parent.tags += node.tags + 1
            parent.link_tags += node.link_tags + (node.tag == "a")
        if parent and not node.is_furniture:
            parent.characters += node.characters
            parent.link_characters += node.link_characters
            parent.density_sum += node.density
            parent.has_headline |= node.has_headline
            if node.peak and (
                not parent.peak or node.peak.density_sum >= parent.peak.density_sum
            ):
                parent.peak = node.peak
    # The body's density caps the threshold for other branches, so penalize it for links in boilerplate too.
    whole_page = replace(
        nodes[0], characters=page_chars, link_characters=page_link_chars
    )
    nodes[0].density = min(
        nodes[0].density, composite_density(whole_page, page_link_ratio)
    )


def _select_content_roots(nodes: list[Node]) -> set[Node]:
    """Return the root nodes of the content subtrees.

    If the page marks its main content with <main> or <article>, the search is limited to that element. Within it,
    the headline and any paragraphs that are siblings of a dense branch are kept regardless of length.
    """
    visible = {nodes[0]}
    for node in nodes:
        if node.parent in visible and node.characters and not node.is_furniture:
            visible.add(node)
    candidates = (
        node
        for node in nodes
        if node in visible and node.has_headline and node.tag in ("main", "article")
    )
    scope = max(candidates, key=lambda node: node.characters, default=nodes[0])
    path = [scope.peak]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    dense_nodes = {scope}
    for node in nodes:
        is_article_text = scope.parent and (
            node.has_headline or node.tag in _PARAGRAPH_TAGS
        )
        if (
            node.parent in dense_nodes
            and node in visible
            and (node.density >= threshold or is_article_text)
        ):
            dense_nodes.add(node)
    return {
        node.peak or node
        for node in dense_nodes
        if node.peak or node.tag in _PARAGRAPH_TAGS
    }
