"""Vocabulary of the URL filter: by category, with inflected and joined forms.

STRICT terms reject a URL wherever they stand.  SITE terms reject it in the host, where they
name what a site offers; in a path they may be a page's mere subject and count as soft.  SOFT
terms need company.
"""

from __future__ import annotations

STRICT = {
    "gambling": """
        casino casinos kasino kasinos sportsbook sportsbooks bookmaker bookmakers bookie bookies baccarat blackjack
        freespin freespins livecasino onlinecasino onlinecasinos casinoonline onlinepoker pokeronline pokerstars
        slotmachine slotmachines slotonline sportsbetting sportwetten togel tragamonedas""",
    "adult": """
        anal bbw bdsm blowjob blowjobs bukkake camgirl camgirls camsex creampie cumshot cumshots deepthroat dildo dildos
        escort escorts fetish fetishes gangbang gangbangs handjob hardcoreporn hentai livesex milf milfs
        nsfw orgy orgies porn porno pornos pornographic pornography pornstar pornstars pussy sexcam sexcams sexchat
        sexshop sextoy sextoys sexvideo sexvideos shemale shemales slut sluts striptease threesome upskirt whore whores
        xrated xvideo xvideos xxx""",
    "pharmacy": "onlinepharmacy pharmacyonline canadianpharmacy",
    "spam": """
        blackhatseo linkfarm linkfarms spambot spambots spammy getrichquick phishing
        malware warez keygen keygens nulled serialz""",
    "tracking": """
        adserver adservers adserving adservice adclick adclicks adtracker adtracking clicktrack clicktracker
        clicktracking doubleclick popunder popunders trackingpixel webbug""",
}
SITE = {
    "gambling": "bet bets betting bettor bettors bingo gamble gambler gamblers gambling jackpot jackpots poker roulette slots wager wagers wagering",
    "adult": "adult adults erotic erotica erotik naked nude nudes nudity sex sexe sexo sexy swinger swingers",
    "pharmacy": """
        ambien cialis kamagra levitra meds modafinil phentermine pill pills sildenafil steroid steroids tadalafil tramadol
        valium viagra xanax""",
    "spam": "backlinks botnet clickbait keylogger keyloggers ransomware spyware spam spams spammer spammers spamming torrent torrents",
    "tracking": "adtech ads advert adverts banner banners popup popups tracker trackers tracking",
}
SOFT = {
    "gambling": "judi odds lottery lotteries lotto slot stake stakes win winner winners winning",
    "adult": "babe babes cam cams dating girls hookup hookups hot lingerie mature sexual singles teen teens webcam webcams",
    "pharmacy": "dose dosage drug drugs generic pharma pharmacy pharmacies prescription tablet tablets weightloss",
    "spam": """
        bonus bonuses cash cheap cheaper cheapest click clicks coupon coupons crack cracked cracks deal deals discount discounts
        earn free giveaway giveaways loan loans payday promo promos replica replicas seo traffic""",
    "tracking": "advertising affiliate affiliates beacon beacons click clicks impression impressions pixel pixels redirect track tracks",
}


def terms(by_category: dict[str, str]) -> tuple[str, ...]:
    """All terms of a vocabulary, each once."""
    return tuple(sorted({term for listed in by_category.values() for term in listed.split()}))
