"""Game constants: API codes, rank tiers and defaults for missing data."""

# Team ids.
BLUE = 100
RED = 200

# Ranked solo queue identifiers, as used in match payloads and rank responses.
RANKED_QUEUE_ID = 420
SOLO_QUEUE_TYPE = "RANKED_SOLO_5x5"

# Status code of a successful game API call.
STATUS_OK = 200

# Tiers from lowest to highest, the divisions within a tier, and the five team positions.
TIERS = (
    "IRON",
    "BRONZE",
    "SILVER",
    "GOLD",
    "PLATINUM",
    "EMERALD",
    "DIAMOND",
    "MASTER",
    "GRANDMASTER",
    "CHALLENGER",
)
DIVISIONS = ("I", "II", "III", "IV")
POSITIONS = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY")

# A player's form is their win rate over this many games, or the neutral rate if they have none.
FORM_GAMES = 10
NEUTRAL_RATE = 0.5

# Serving-time defaults for a live player with no solo rank or no position.
DEFAULT_STANDING = {
    "tier": "GOLD",
    "division": "IV",
    "league_points": 50,
    "wins": 50,
    "losses": 50,
}
DEFAULT_POSITION = "UTILITY"
