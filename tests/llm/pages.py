"""Handwritten fictional pages in common site layouts, with their expected main text."""

TITLE = "Harbour ferry returns after a long winter"
ARTICLE_PARAGRAPHS = [
    "The ferry left the harbour on Monday for the first time since November, with forty passengers"
    " and a brass band on board.",
    "Repairs to the hull took longer than planned, the operator said, because a part had to be cast"
    " anew at a foundry in the north.",
    "Tickets cost the same.",
    "From June there will be a second crossing each evening, which the islanders have been asking"
    " for since the old bridge was closed.",
]

_BODY = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
_MENU_ITEMS = "".join(
    f"<li><a href='/'>{name}</a></li>" for name in ("Home", "News", "Sport")
)
_MENU = f"<ul>{_MENU_ITEMS}</ul>"
_COMMENT_TEXT = "I took this boat every summer as a child, and I am glad to see it back on the water. "
_COMMENT_HTML = f'<li class="comment"><cite>Sam</cite><div class="comment-body"><p>{_COMMENT_TEXT}</p></div>'
_COOKIE_NOTICE = "We use cookies to improve your experience. By going on you agree to our use of them."
_ABOUT = "The Coast Courier has reported on the islands and their people for over a hundred years."

_SOURCES = {
    "semantic": f"""
        <header><h1><a href="/">Coast Courier</a></h1><nav>{_MENU}</nav></header>
        <main><article><h1>{TITLE}</h1>{_BODY}<footer>Filed under travel</footer></article>
        <section id="comments"><h2>Comments</h2>{f"<article><p>{_COMMENT_TEXT * 4}</p></article>" * 5}
        </section></main><aside><p>{_ABOUT}</p></aside><footer><p>{_ABOUT}</p></footer>""",
    "blog": f"""
        <div id="page" class="site has-sidebar"><div id="masthead">{_MENU}</div>
        <div class="cookie-banner"><p>{_COOKIE_NOTICE}</p><button>Accept</button></div>
        <div id="content"><div class="post"><h1 class="entry-title">{TITLE}</h1>
        <div class="entry-content">{_BODY}<div class="ad-slot">Buy boots today and save.</div></div>
        </div><div id="comments"><ol class="commentList">
        {_COMMENT_HTML * 9}
        </ol></div></div><div id="sidebar"><div class="widget"><p>{_ABOUT}</p></div></div></div>""",
    "meaningless_names": f"""
        <div class="c1">{_MENU}</div><div class="c2"><div class="c3"><h1>{TITLE}</h1>{_BODY}</div>
        <div class="c4"><h3>More</h3>{_MENU}<p>{_ABOUT}</p></div></div>
        <div class="c5">{f"<div><b>Sam</b><p>{_COMMENT_TEXT}</p></div>" * 3}</div>
        <div class="c6">&copy; Coast Courier. All rights reserved.</div>""",
    "table": f"""
        <table><tr><td colspan=2><b>Coast Courier</b></td></tr>
        <tr><td>{_MENU}</td><td><h1>{TITLE}</h1>{_BODY}</td></tr>
        <tr><td colspan=2><a href="/">Imprint</a> &copy; Coast Courier</td></tr></table>""",
    "clutter_inside": f"""
        <nav>{_MENU}</nav><article><h1>{TITLE}</h1><div class="share">{_MENU}</div>{_BODY}
        <aside><p>{_ABOUT}</p></aside><form><p>Get our letter every week.</p><input></form>
        <div class="comments">{f"<p>{_COMMENT_TEXT * 3}</p>" * 6}</div></article>""",
}

HANDWRITTEN_PAGES = {
    name: (source, "\n".join([TITLE, *ARTICLE_PARAGRAPHS]))
    for name, source in _SOURCES.items()
}
