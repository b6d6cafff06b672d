"""Synthetic HTML templates modelled on common types of website.

None of these pages appear in the model's training data.
``{keep}`` is a placeholder for a main-content block and ``{drop}`` for boilerplate text.
"""

MENU = '<ul><li><a href="/">Home</a><li><a href="/a">About</a><li><a href="/c">Shop</a></ul>'

PAGES = {
    "blog": """<div id=page class=site><header id=masthead><p class=site-description>{drop}</p>
        {menu}</header><div id=primary class=content-area><article class="post hentry tag-social">
        <header class=entry-header><h1 class=entry-title>{keep}</h1></header>
        <div class=entry-content><p>{keep}</p><p>{keep}</p><div class=sharedaddy>{menu}</div></div>
        </article><div id=comments class=comments-area><ol class=comment-list><li><p>{drop}</ol>
        </div></div><div id=secondary class=widget-area><p>{drop}</p></div></div>""",
    "manual": """<div class=wy-grid-for-nav><nav class=wy-nav-side>{menu}</nav>
        <section class=wy-nav-content-wrap><div role=main class=document><section id=install>
        <h1>{keep}</h1><p>{keep}</p><section id=search-paths><h2>{keep}</h2><p>{keep}</p>
        <div class=highlight><pre>{keep}</pre></div></section></section></div>
        <footer><p>{drop}</p></footer></section></div>""",
    "paper": """<header>{menu}</header><main><h1>{keep}</h1><section id=abstract><p>{keep}</section>
        <section id=feedback-control><h2>{keep}</h2><p>{keep}</p></section><section id=discussion>
        <p>{keep}</p><figure><img src=a><figcaption>{keep}</figcaption></figure></section></main>
        <aside><p>{drop}</p></aside>""",
    "encyclopedia": """<div id=mw-head>{menu}</div><div id=content class=mw-body><h1>{keep}</h1>
        <div id=bodyContent><div class=mw-parser-output><p>{keep}</p><div id=toc class=toc>{menu}
        </div><h2><span id=Legal_status>{keep}</span></h2><p>{keep}</p><ul><li>{keep}</ul>
        <div class=navbox>{menu}</div></div></div></div><div id=footer><p>{drop}</p></div>""",
    "news": """<div id=onetrust-consent-sdk><p>{drop}</p><button>OK</button></div>
        <div class=TopBar_root__x1>{menu}</div><div class=Story_root__a2><h1>{keep}</h1>
        <div class=Story_body__b3><p>{keep}</p><div id=div-gpt-ad-17>{drop}</div><p>{keep}</p>
        <blockquote>{keep}</blockquote></div></div><div class=MostPopular>{menu}</div>""",
    "components": """<app-root><site-header><p>{drop}</p>{menu}</site-header><story-view>
        <h1>{keep}</h1><p>{keep}</p><p>{keep}</p></story-view><comment-thread><p>{drop}</p>
        <p>{drop}</p></comment-thread><site-footer>{drop}</site-footer></app-root>""",
    "utility classes": """<div class="flex top-0 border-b">{menu}</div><div class="mx-auto mt-4">
        <h1 class=font-bold>{keep}</h1><p class=mb-2>{keep}</p><p class=mb-2>{keep}</p></div>
        <div class="bg-gray-100 p-4"><p>&copy; {drop}</p>{menu}</div>""",
    "tables": """<center><table><tr><td colspan=2><font size=5>Club pages</font><tr><td width=120>
        {menu}<td><h2>{keep}</h2><p>{keep}<p>{keep}<tr><td colspan=2><small>&copy; {drop}</small>
        </table></center>""",
    "recipe": """<nav>{menu}</nav><article><h1>{keep}</h1><p>{keep}</p><div class=ingredients><ul>
        <li>{keep}<li>{keep}</ul></div><div class=steps><ol><li>{keep}<li>{keep}</ol></div>
        <form class=rating><p>{drop}</p><input></form></article><footer>{drop}</footer>""",
    "press release": """<div class=topnav>{menu}</div><div class=breadcrumbs>{menu}</div>
        <div id=main><h1>{keep}</h1><p>{keep}</p><table class=share-prices><tr><td>{keep}<td>{keep}
        </table><p>{keep}</p></div><div class=sitefooter><p>{drop}</p></div>""",
    "public office": """<div class=cookie-banner><p>{drop}</p></div><header role=banner>{menu}
        </header><main><div class=grid-row><div class=two-thirds><h1>{keep}</h1><p>{keep}</p>
        <details><summary>{keep}</summary><div>{keep}</div></details></div><div class=one-third>
        <div class=related-items>{menu}</div></div></div></main>""",
    "gallery story": """<nav>{menu}</nav><article><section><h1>{keep}</h1><div><p>{keep}</p></div>
        </section><section><video controls>{drop}</video><div><p>{keep}</p><p>{keep}</p></div>
        </section></article><div class=newsletter-signup><p>{drop}</p></div>""",
}
