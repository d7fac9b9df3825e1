"""Render articles in synthetic page layouts to produce training data with known labels.

Labels derived from markup only teach a model what the markup already says. This module adds menus,
adverts and comments with and without descriptive names, and gives some article sections misleading
names, so the model has to learn how reliable each cue is.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random

# Templates for one article block, whose text is split into a prefix, a word and a suffix.
_BLOCK_TEMPLATES = (
    *["<p>{0}{1}{2}</p>"] * 8,
    "<div>{0}{1}{2}</div>",
    "<ul><li>{0}{1}{2}</li></ul>",
    "<p>{0}<a href=/more>{1}</a>{2}</p>",
    "<p>{0}<span class=search-hit>{1}</span>{2}</p>",
    "<pre><span class=comment>{0}{1}{2}</span></pre>",
    "<h3 id=side-effects>{0}{1}{2}</h3>",
    "<section id=legal-status><p>{0}{1}{2}</p></section>",
    "<section><header><h2>{0}{1}{2}</h2></header></section>",
    "<table><tr class=header><th>{0}{1}{2}</table>",
)
# Templates for in-article boilerplate, article wrappers and surrounding boilerplate, respectively.
_INSERT_TEMPLATES = (
    "<div class=advert>{line}</div>",
    "<aside><p>{line}</p></aside>",
    "<div id=related><h3>{words}</h3>{links}</div>",
    "<div id=share>{words}</div>",
    "{links}",
)
_WRAPPER_TEMPLATES = (
    "<article>{}</article>",
    "<main><div>{}</div></main>",
    "<div class=post-body>{}</div>",
    "<div><div>{}</div></div>",
)
_BOILERPLATE_TEMPLATES = (
    "<nav>{links}</nav>",
    "<div>{links}</div>",
    "<div><h3>{words}</h3>{links}</div>",
    "<header><h2>{words}</h2></header>",
    "<div class=cookie-notice><p>{line}</p></div>",
    "<div>{words} <span class=meta>{words}</span></div>",
    "<div><a href=/user>{words}</a><p>{line}</p></div>",
    "<footer>{line}</footer>",
    "<div>&copy; {words}</div>",
)


def generate_synthetic_page(article: str, filler: Sequence[str], seed: int) -> str:
    """Generate an HTML page with ``article`` as its main text and boilerplate from ``filler``."""
    rng, (first_line, *lines) = Random(seed), article.split("\n")

    def render_boilerplate(templates: Sequence[str], max_count: int) -> str:
        line = escape(rng.choice(filler))
        links = "".join(f"<li><a href=/>{word}</a>" for word in (line.split() * 5)[:5])
        fields = {
            "line": line,
            "words": " ".join(line.split()[:2]),
            "links": f"<ul>{links}</ul>",
        }
        sampled = rng.sample(templates, rng.randint(0, max_count))
        return "".join(template.format(**fields) for template in sampled)

    def render_block(line: str) -> str:
        prefix, word, suffix = line.partition(rng.choice(line.split()))
        markup = rng.choice(_BLOCK_TEMPLATES).format(
            *map(escape, (prefix, word, suffix))
        )
        return markup + render_boilerplate(_INSERT_TEMPLATES, rng.randint(0, 1))

    first_block = (
        f"<h1>{escape(first_line)}</h1>"
        if rng.random() < 0.8
        else render_block(first_line)
    )
    body = rng.choice(_WRAPPER_TEMPLATES).format(
        first_block + "".join(map(render_block, lines))
    )
    return (
        render_boilerplate(_BOILERPLATE_TEMPLATES, 3)
        + body
        + render_boilerplate(_BOILERPLATE_TEMPLATES, 3)
    )
