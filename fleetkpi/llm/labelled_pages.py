"""Short pages, written for training, in which ``data-main`` marks the elements that hold the main text.

``data-main="no"`` marks furniture inside them.
"""

PAGES = [
    """<body><header class="site-header"><a href="/">Home</a></header><nav class="menu"><ul><li><a href="/a">News</a></li>
    <li><a href="/b">Sport</a></li></ul></nav><div class="ad banner">Buy two and save now.</div>
    <article data-main><h1>River bridge reopens</h1><p>The bridge over the river opened again on Monday after two years.</p>
    <p>Crews had replaced <a href="/s">the old steel</a> and widened the path.</p></article>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a href="/c">Storm warning</a></li></ul></aside>
    <section class="comments"><h3>Comments</h3><div class="comment"><p>Great news, I use this bridge daily.</p></div></section>
    <footer>&copy; 2020 Example. All rights reserved.</footer></body>""",
    """<body><div id="nav"><a href="/">Start</a> <a href="/shop">Shop</a></div><div class="cookie-notice notice"><p>We use cookies
    to make this site better.</p><button>Accept</button></div><main data-main><h1>Baking bread</h1><p>Mix flour, water and
    salt, then let the dough rest for an hour.</p><ul><li>Flour</li><li>Water and a little salt</li></ul><p>Bake it until the
    crust is brown.</p></main><div class="related"><h4>Related</h4><a href="/x">Making butter</a></div>
    <form class="newsletter"><label>Your mail</label><input><button>Subscribe</button></form>
    <div class="footer"><p>Imprint and contact</p></div></body>""",
    """<body><div class="header"><h2>The Daily Page</h2></div><div class="content post" data-main><h2>A walk in the hills</h2>
    <p>We set out early and reached the first ridge before the sun did.</p><blockquote><p>Never trust a dry stream.</p></blockquote>
    <div class="wrapper container page"><p>By noon the valley lay under cloud, and we turned back.</p></div></div>
    <div class="share social"><a href="/t">Share</a></div><div id="comments"><ol><li class="comment reply"><p>I was there last
    year and it rained all day long.</p></li></ol></div><div class="sidebar widget"><p>About the author of these pages.</p></div></body>""",
    """<body><nav><a href="/1">One</a><a href="/2">Two</a></nav><article data-main><header><h1>Tides</h1></header><section>
    <h2>Cause</h2><p>Tides follow the moon and, to a lesser degree, the sun.</p></section><table><tr><td>High water</td><td>Six
    in the morning</td></tr></table><pre>height = mean + range</pre></article><div class="advert sponsored promo"><p>A word from
    our sponsor: the best boots for every coast.</p></div><div class="alert notice"><p>This site will be closed for repairs.</p>
    </div><footer><ul><li><a href="/p">Privacy</a></li></ul><p>Published by the harbour office.</p></footer></body>""",
    """<body><div class="topbar breadcrumb"><a href="/">Home</a> / <a href="/h">Help</a></div><div role="main" class="entry article"
    data-main><h1>Changing a tyre</h1><p>Loosen the nuts before you lift the car.</p><p>Short and simple.</p><ol><li>Lift the
    car.</li><li>Swap the wheel.</li></ol><figure><figcaption>The jack sits behind the front wheel.</figcaption></figure></div>
    <aside><p>Our shop has tyres for every season.</p></aside><section class="discussion responses"><p>This helped me on a cold
    night, thank you so much.</p></section><form class="search login"><p>Sign in to save this page.</p></form></body>""",
    """<body><div class="popup modal subscribe"><p>Get our letter every week.</p></div><div class="page wrapper container"><div
    class="ads"><p>Cheap flights to warm places are waiting for you today.</p></div><div class="text story body" data-main><p>The
    old library kept its books in a cellar.</p><p>Nobody knew how many there were.</p></div><div class="pagination pager"><a
    href="/2">Next</a></div><div class="disclaimer legal copyright"><p>No liability is taken for these texts.</p></div></div></body>""",
    """<body><header><h1>City paper</h1><p>Founded long ago.</p></header><article data-main><h1>New park</h1><p>The council voted
    for a park by the station.</p><div class="ad sponsored" data-main="no"><p>Garden chairs at half price.</p></div><p>Work starts
    in spring.</p><form data-main="no"><p>Tell us what you think.</p></form><section class="comments" data-main="no"><h3>Readers
    say</h3><div class="comment"><p>About time, the old yard was ugly.</p></div></section></article></body>""",
    """<body><main data-main><h2>Soup</h2><nav class="toc menu" data-main="no"><ul><li><a href="#1">Method</a></li></ul></nav><p>Boil the
    bones for a day.</p><p>Add salt.</p><aside class="sidebar related" data-main="no"><p>Ten other soups to try this week.</p></aside>
    <div class="share social notice" data-main="no"><p>Tell your friends.</p></div><footer data-main="no"><p>Filed under soups.</p>
    </footer><div id="comments" class="discussion" data-main="no"><ul><li class="comment reply"><p>Mine burned.</p></li></ul></div>
    </main></body>""",
    """<body data-main><h1>Notes on glass</h1><p>Glass is made of sand, soda and lime.</p><p>It is clear when it is pure.</p><p>Old
    panes are thicker at one end.</p></body>""",
    """<p data-main>A letter without any frame.</p><p data-main>It has two paragraphs and ends here.</p>""",
    """<body data-main><nav data-main="no"><a href="/">Home</a></nav><h1>Train times</h1><p>The first train leaves at six.</p><p>The
    last one comes back at ten.</p><hr><div class="footer" data-main="no"><p>Printed by the station.</p></div></body>""",
    """<body><header class="masthead"><h1>Valley news</h1><p>Every day since the flood.</p></header><article data-main><nav
    data-main="no"><ul><li><a href="#a">Start</a></li></ul></nav><h1>Bees return</h1><p>The hives by the mill are full again.</p>
    <aside data-main="no"><h3>More</h3><p>Honey prices rise.</p></aside><p>Keepers credit the mild winter.</p><div
    class="advertisement advertising" data-main="no"><p>New boots for old.</p></div><form data-main="no"><p>Write to us.</p></form><p>A
    second swarm is due.</p><div class="sidebar" data-main="no"><p>Five gardens to see.</p></div></article></body>""",
    """<body><header><h1>Museum site</h1></header><main data-main><h1>Sources</h1><p><a href="/m">The map room</a></p><ul><li><a
    href="/k">Letters of a keeper</a></li><li><a href="/l">Logs of the lighthouse</a></li></ul><p>All of them can be read on the
    spot.</p><aside data-main="no"><p>Open until five.</p></aside></main><footer><p>By the museum.</p></footer></body>""",
    """<body><header role="banner"><h1>Harbour times</h1><h2>News from the quay</h2></header><div role="navigation"><a href="/">Home</a>
    </div><div role="main" data-main><p>The ferry runs again.</p><p>It takes an hour.</p></div><div role="complementary"><p>Tide tables
    are sold here.</p></div><section class="comment response"><h2>Comments</h2><p>At last, I missed it.</p></section><div
    role="contentinfo"><p>Harbour times, since the war.</p></div></body>""",
    """<body><div class="post-header header"><p>The walking blog</p></div><div class="post" data-main><h2>Mud and stiles</h2><p>The path
    was under water.</p><p>We took the road.</p></div><div class="related-posts"><h3>Related posts</h3><p>Ten dry walks for
    spring.</p></div><div class="recent-posts widget"><p>Boots that last.</p></div></body>""",
    """<body data-main><p>The well was dug by hand.</p><p>It took a summer.</p><p>The water is cold and tastes of iron.</p></body>""",
    """<body data-main><p>Dear neighbours, the gate stays shut at night.</p><p>Ask at the mill for a key.</p></body>""",
    """<body><dialog><p>This page stores cookies.</p><button>Fine</button></dialog><div id="masthead"><h1>Hill farm</h1></div><section
    data-main><h1>Lambing</h1><p>The first lambs came in the snow.</p><p>Read these as well:</p><ul><li><a href="/1">How to dry a
    lamb</a></li><li><a href="/2">When to call the vet</a></li><li><a href="/3">Feeding by hand</a></li></ul></section><section
    class="comments"><h2>Two comments</h2><p>We lost three last year.</p></section><div id="colophon"><p>Set in lead.</p></div></body>""",
    """<body><div class="gdpr consent"><p>Your data stays with us and our partners.</p></div><div class="signup"><p>Join ten thousand
    readers.</p></div><article data-main><h1>Old maps</h1><p>Most of them show <span class="place name">the marsh</span> as a lake.</p>
    <ins class="adsbygoogle" data-main="no">Frames for every map</ins><p>Links to all sheets:</p><ol><li><a href="/n">North sheet</a></li>
    <li><a href="/s">South sheet</a></li></ol><p>The rest <span class="ad sponsored" data-main="no">Buy a globe</span> was lost.</p><div
    class="promo promotion" data-main="no"><p>Our atlas is out now.</p></div></article><div id="disqus_thread"><p>My aunt has the west
    sheet.</p></div></body>""",
    """<body><table><tr><td><a href="/">Start</a><br><a href="/b">Boats</a><br><a href="/c">Crews</a></td><td data-main><h1>The
    regatta</h1><p>Nine boats left the quay.</p><p>Four of them came back.</p></td></tr></table></body>""",
    """<body><table><tr><td colspan="2"><a href="/">Home</a> <a href="/g">Guests</a></td></tr><tr><td><a href="/1">Spring</a> <a
    href="/2">Summer</a></td><td data-main><p>The inn has six rooms.</p><p>Breakfast is at eight.</p></td></tr></table></body>""",
    """<body><h1 data-main>Lost keys</h1><p data-main>Found by the pump on Sunday.</p><div class="user comments" data-main="no"><p>Those
    are mine, thank you.</p></div></body>""",
    """<body data-main><h1>Opening hours</h1><p>Closed on Mondays.</p><hr><div id="respond" class="reply" data-main="no"><h3>Leave a
    reply</h3><p>Your address stays hidden.</p></div></body>""",
    """<body data-main><ul><li>Two eggs</li><li>A cup of milk</li><li>Some flour</li></ul></body>""",
    """<body data-main><h1>Packing list</h1><ol><li>Rope</li><li>A dry shirt</li><li>Matches</li></ol></body>""",
    """<body data-main><h1>Links on bees</h1><ul><li><a href="/1">Hives in winter</a></li><li><a href="/2">Honey and its colours</a></li></ul>
    </body>""",
    """<body><main data-main><h1>Reports</h1><p>All years can be read here.</p><ul><li><a href="/1">First year</a></li><li><a href="/2">Second
    year</a></li><li><a href="/3">Third year</a></li></ul></main><div class="teaser recommended"><h3><a href="/x">Flood plans</a></h3><p>The
    dam is to be raised.</p></div><ul class="teaser"><li><a href="/y">Dry wells</a></li><li><a href="/z">Wet cellars</a></li></ul></body>""",
]


MENU = "".join(f'<li><a href="/{word}">{word}</a></li>' for word in "Home Farms Mills Fairs Roads Inns Boats Bells Weather Maps".split())
# Furniture as it stands before, inside and after main texts.
FURNITURE = [
    '<div class="ad advert">Boots at half price this week, and laces for nothing.</div>', '<ins class="adsbygoogle">Cheap lamps for every room</ins>',
    '<div class="sponsored sponsor"><p>Paid for by the harbour bank.</p></div>', '<div class="promo banner"><p>Our new calendar is out.</p></div>',
    '<div class="cookie consent"><p>We store cookies on your device.</p><button>Agree</button></div>',
    '<dialog><p>Please read our new terms.</p><button>Close</button></dialog>', '<div class="gdpr privacy"><p>We care for your data.</p></div>',
    '<div role="alert"><p>The shop is closed today.</p></div>', '<div class="notice notification"><p>This page moves soon.</p></div>',
    '<div class="popup modal overlay"><p>Wait, there is more to read.</p></div>',
    '<div class="newsletter signup"><h3>Our letter</h3><p>News from the valley every Friday.</p></div>',
    '<div class="subscribe paywall"><p>Read on for one coin a week.</p></div>', '<div class="login register"><p>Members sign in here.</p></div>',
    f"<nav><ul>{MENU}</ul></nav>", '<div class="menu navbar"><a href="/">Home</a> <a href="/a">Mills</a></div>',
    f'<ul class="navigation">{MENU}</ul>',
    '<div><a href="/">Home</a> <a href="/a">Fairs</a> <a href="/b">Fields</a></div>', '<div><div><a href="/">Start</a><a href="/a">Prices</a></div></div>',
    '<div class="menu">Start</div>', '<div class="breadcrumb"><a href="/">Home</a> / <a href="/a">News</a></div>', '<div class="pagination"><a href="/2">Next</a></div>',
    '<div class="share social"><a href="/s">Share</a> <a href="/p">Print</a></div>', '<div class="tag category"><a href="/t">Weather</a></div>',
    '<ul class="teaser"><li><a href="/1">Ice on the lake</a></li><li><a href="/2">A barn burns down</a></li></ul>',
    '<div class="related recommended"><h3>Read more</h3><p>The mill has a new wheel.</p></div>',
    '<div class="popular trending"><h4>Most read</h4><a href="/1">A cow in the pond</a></div>',
    '<aside><h3>Nearby</h3><p>Two rooms to let.</p></aside>', '<div class="sidebar widget"><h3>Weather</h3><p>Rain until noon.</p></div>',
    '<div class="masthead"><h1>The Valley Post</h1></div>', '<div class="header"><h1>Mill and Field</h1><p>Since the great flood.</p></div>',
    '<div class="footer colophon"><p>Printed by the mill press.</p></div>', '<footer>All rights reserved by the mill press and its heirs.</footer>',
    '<div role="contentinfo"><p>Set in the old mill.</p></div>', '<div role="complementary"><p>Tide tables are sold here.</p></div>',
    '<div class="social follow"><a href="/f">Follow us</a></div>', '<div class="author bio"><p>Ann writes about mills.</p></div>',
    '<div class="copyright legal imprint"><p>No copies without leave.</p></div>',
    '<form><label>Name</label><input><p>We answer within a week.</p></form>',
    '<section class="comments"><h2>Comments</h2><p>My barn has one just like it.</p></section>',
    '<ol class="comment"><li><p>We had the same last year.</p></li><li><p>So did we, twice.</p></li></ol>',
    '<div class="comment"><p>What a fine story this is.</p></div>', '<div id="disqus"><p>First to say thanks.</p></div>',
    '<div id="respond"><h3>Leave a reply</h3><p>Your address stays hidden.</p></div>',
    '<div class="discussion thread"><article class="comment"><p>I doubt that very much.</p></article></div>',
    '<section class="reader response"><div><p>It was colder in my youth.</p></div></section>',
]
MAIN_TEXTS = [
    """<article data-main><header><h1>Frost in May</h1></header><p>The buds froze on the second night of the month.</p><ul><li><a
    href="/1">Frost of last year</a></li><li><a href="/2">Ice in June</a></li></ul>{}<p>Most trees will bear again.</p></article>""",
    "<div class='post entry content' data-main><h2>The ford</h2><p>Carts cross where the river is wide and slow.</p><ul><li>Keep left</li><li>Mind the stones</li></ul>{}</div>",
    """<section class="post text" data-main><p>The tower has four bells, and each has a name.</p><table><tr><th>Bell</th><th>Year</th></tr><tr><td>Anna</td>
    <td>1702</td></tr><tr><td><a href="/m">Maria</a></td><td>1713</td></tr></table>{}<p>See <a href="/b">how they were cast</a> as well.</p></section>""",
    """<main data-main><h1>Books on sheep</h1><p>These can be borrowed.</p><ul><li><a href="/1">Wool and weather</a></li><li><a href="/2">The
    lame ewe</a></li><li><a href="/3">Dogs that herd</a></li><li><a href="/4">Shearing</a></li><li><a href="/5">Lambs in the
    snow</a></li><li><a href="/6">Fences</a></li></ul>{}</main>""",
    """<table><tr><td><a href="/">Home</a><br><a href="/a">Inns</a> <a href="/b">Roads</a></td><td data-main><h1>The pass</h1><p>Snow lies there
    until June.</p>{}<p>Take a guide.</p></td><td><a href="/c">Huts</a> <a href="/d">Huts in winter</a></td></tr></table>""",
]


def labelled_pages() -> list[str]:
    """``PAGES``, and each piece of furniture around and inside each main text."""
    turned = lambda steps: FURNITURE[steps:] + FURNITURE[:steps]
    frames = list(zip(FURNITURE, turned(13), turned(7), turned(28)))
    apart = [f"<body>{a}{b}{text.format('')}{c}{d}</body>" for text in MAIN_TEXTS for a, b, c, d in frames]
    inside = [f"<body>{text.format(piece.replace('>', ' data-main=no>', 1))}</body>" for text in MAIN_TEXTS for piece in FURNITURE]
    return PAGES + apart + inside
