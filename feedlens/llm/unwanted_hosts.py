"""Words in host names that tell of unwanted sites, by kind of site.

A host is split at everything that is no letter, so that ``casino`` stands for
``casino-win.example.com``, ``www.casino.example`` and ``casino88.example``,
but not for ``casinova.example``.  Words that are as common in the names of
ordinary sites (``track``, ``drugs``, ``games``, ``virus``) are left out.
"""

from __future__ import annotations

HOST_WORDS = {
    "adverts and trackers": "ads adclick adclicks adnetwork adserve adserver adservers adservice adservices adserving adsystem adtech "
    "adtracker adtracking advert adverts advertising adware banners clickbait clicktrack clicktracker clicktracking "
    "doubleclick popads popunder popunders popup popups retargeting telemetry tracker trackers tracking",
    "gambling": "baccarat bet bets betting bingo blackjack bookie bookies bookmaker bookmakers casino casinos gamble gambling jackpot "
    "jackpots keno lotto poker roulette slots sportsbook sportsbooks sweepstakes wager wagering",
    "adult": "adult adults camgirl camgirls camsex erotic erotica escort escorts fetish hentai hookup hookups milf naked nsfw nude nudes "
    "porn porno pornos sex sexcam sexcams sexy striptease webcamsex xxx",
    "pharmacy": "cialis drugstore kamagra levitra meds onlinepharmacy pharmacies pharmacy phentermine pill pills rx steroids tadalafil "
    "tramadol valium viagra xanax",
    "malware and fraud": "botnet exploitkit keylogger malware phish phishing ransomware rootkit scam scams scareware spyware trojan trojans",
    "piracy": "cracked cracks crackz keygen keygens nulled serialz torrent torrents warez",
    "spam and link farms": "backlink backlinks clickfarm doorway freebies getrich linkfarm linkfarms replica replicas spam spammer spammers "
    "spamming",
    "loans and quick money": "cashadvance fastcash forex payday paydayloan paydayloans quickcash",
}
