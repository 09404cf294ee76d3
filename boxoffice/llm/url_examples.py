"""Labelled URLs to train the URL filter on: made-up sites, as a reviewer of a crawl would sort them.

Write the verdict, the host and path, one URL a line.
"""

URLS = """\
block cheap-pills-online.example/buy/viagra
block pills4u.example/order/cialis-no-prescription
block www.discount-pharmacy.example/rx/cheap-meds.html
block canadian-meds.example/buy-pills/
block diet-pills.example/miracle-weight-loss
block best-casino-bonus.example/free-spins
block casino-royal.example/slots/jackpot
block online-poker-win.example/en/bonus-code
block www.slots-jackpot.example/play-now
block bet-big.example/betting/free-bet
block sports-betting-tips.example/odds/bonus
block payday-loans-fast.example/apply-now
block quick-loan.example/cash/no-credit-check
block easy-cash.example/make-money-fast
block earn-money-online.example/work-from-home
block crypto-doubler.example/invest/bitcoin-x2
block free-bitcoin.example/claim/giveaway
block hot-singles.example/chat/xxx
block xxx-videos.example/porn/free
block adult-cams.example/live/sex
block sexy-dating.example/hookup
block replica-watches.example/rolex-cheap
block fake-bags.example/replica/luxury-sale
block cheap-jerseys.example/wholesale/nfl
block free-download-crack.example/keygen/serial
block warez-paradise.example/torrent/cracked
block full-version-crack.example/download.html
block spam-links.example/seo/backlinks
block link-farm.example/links/page1
block seo-farm.example/directory/backlinks.html
block buy-followers.example/instagram/likes
block article-spinner.example/spam/content
block click-here-now.example/win/prize
block you-won-a-prize.example/claim-now
block free-iphone.example/survey/winner
block login-verify-account.example/secure/update-password
block bank-alert.example/verify/login.php
block cheap-essays.example/buy-essay-online
block spam.example/cheap/pills
block ad-farm.example/popup/ads
block popads.example/click/track
block pills.example/en/1
block casino.example/de/2
block farm-of-links.example/fr/3
block spammy.example/es/4
block cheap-viagra.example/en/5.html
block free-betting-tips.example/bets/today
block big-bets.example/free/bet
block live-bets.example/sports
block bets-and-odds.example/bonus
block casino-wins.example/en/spins
block win-casino.example/jackpot
block lucky-casino.example/fr/roulette
block poker-casino.example/bonus/free
block win-big-slots.example/spins
block pills-shop.example/cheap
block cheap-meds.example/pills/order
block buy-viagra-cheap.example/rx
block online-pharmacy-pills.example/cialis
block slimming-pills.example/buy
block fast-payday-loans.example/cash
block instant-loans.example/apply
block cash-loans-online.example/payday
block free-porn.example/xxx/videos
block xxx-cams.example/live
block sex-chat.example/singles
block singles-dating.example/hot/sex
block crack-serials.example/download/keygen
block free-keygen.example/crack
block torrent-cracks.example/warez
block win-free-prize.example/survey
block claim-your-prize.example/winner
block free-gift-cards.example/survey/claim
block ads.network.example/track/click
block ad-tracker.example/pixel
block tracking-pixel.example/ads
block adserver.example/banner/click
block click-tracker.example/ads/redirect
block popup-ads.example/track
block spam-site.example/farm/links
block content-farm.example/spam
block backlinks-farm.example/seo
block cheap-replica.example/watches
block replica-bags.example/cheap/luxury
block bitcoin-giveaway.example/crypto/free
block crypto-profits.example/invest/bitcoin
allow www.city-library.example/opening-hours
allow library.example/catalogue/search
allow www.university.example/research/papers
allow physics.university.example/people/staff
allow docs.opendb.example/manual/install.html
allow docs.toolkit.example/en/latest/index.html
allow wiki.gardeners.example/tomato
allow en.encyclopedia.example/wiki/river
allow de.encyclopedia.example/wiki/fluss
allow fr.encyclopedia.example/wiki/riviere
allow es.encyclopedia.example/wiki/rio
allow news.daily-post.example/world/2024/05/12
allow www.morningpaper.example/politics/article-1203
allow blog.annas-kitchen.example/soup/lentils
allow blog.travelnotes.example/2023/portugal
allow blog.codingdays.example/post/42
allow m.weather.example/forecast/berlin
allow www.weather.example/en/today
allow museum.example/exhibitions/modern-art
allow www.townhall.example/services/passport
allow health.ministry.example/vaccination/schedule
allow court.example/decisions/2022/17
allow statistics.example/tables/population
allow www.school.example/timetable
allow shop.bikeparts.example/wheels/26-inch
allow www.bookshop.example/fiction/new
allow www.hotel-seaview.example/rooms
allow restaurant-luna.example/menu
allow www.train.example/timetable/north
allow airport.example/arrivals
allow forum.photography.example/thread/9912
allow forum.linuxusers.example/t/kernel-panic/31
allow code.example/project/readme
allow lists.mailinglist.example/archive/2021/march.html
allow www.orchestra.example/concerts
allow film-festival.example/programme
allow www.football-club.example/results/season-2022
allow chess.example/games/openings
allow astronomy.example/planets/mars
allow birds.example/species/robin
allow recipes.example/cake/apple.html
allow www.garden.example/plants/roses
allow history.example/rome/republic
allow maps.example/hiking/trail-7
allow www.thornton.example/en/12
allow blog.rathen.example/fr/88
allow m.tinsley.example/es/204.html
allow theron.example/de/17/
allow www.hertha.example/en/731
allow blog.thanet.example/de/9
allow thorwald.example/fr/65.html
allow m.shelby.example/en/480/
allow ionian.example/es/33
allow www.intheround.example/en/601
allow blog.erland.example/fr/270
allow theresa.example/en/5
allow m.withers.example/de/118.html
allow www.ingram.example/es/92/
allow blog.outhwaite.example/en/377
allow www.county-library.example/catalogue/new
allow archive.example/letters/1890
allow www.college.example/research/projects
allow news.evening-post.example/politics/2022/03/01
allow blog.ritas-garden.example/roses
allow docs.database.example/en/manual/index.html
allow en.dictionary.example/wiki/word
allow m.timetable.example/north/today
allow www.theatre.example/programme/season-2024
allow forum.cycling.example/thread/411
allow www.hospital.example/services/opening-hours
allow www.thornbury.example/es/55
allow blog.rethel.example/en/310/
allow m.inverness.example/fr/7.html
allow thistlewood.example/en/41
allow www.northgate.example/de/230
allow smith-and-heath.example/fr/19
allow blog.hawthorne.example/en/902/
allow m.southend.example/es/61.html
allow whitmore.example/en/14
allow eastbourne.example/de/77
allow www.ellesmere.example/fr/508
allow m.bethan.example/en/350
allow arthur.example/es/129/
allow nathan.example/en/66.html
allow blog.matthes.example/de/481
allow www.gunther.example/fr/3
allow letters.example/en/2
allow authors.example/essays/94
allow smithy.example/tools
allow m.heather.example/de/15
allow mountain-huts.example/map
allow potter.example/workshop/glaze
allow www.lighthouse.example/visit
allow toronto.example/parks
allow brother-and-son.example/joinery
allow weathervane.example/about
allow www.threads.example/knitting/socks
"""
