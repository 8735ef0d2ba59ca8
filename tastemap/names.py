"""Column names and rating constants shared across the library."""

USER = "user_id"
ITEM = "business_id"
NEIGHBOR = "neighbor_id"
ITEM_1 = "business_id_1"
ITEM_2 = "business_id_2"

# Key columns for a cell of the user-business matrix, and for an unordered business pair (smaller ID first).
CELL_KEYS = (USER, ITEM)
PAIR_KEYS = (ITEM_1, ITEM_2)

# Rater counts for the two businesses in a pair.
SIZE_COLUMNS = ("n_users_1", "n_users_2")

# The fallback rating when no data is available, and the bounds of the star scale.
DEFAULT_STARS = 3.5
STAR_SCALE = (1.0, 5.0)
