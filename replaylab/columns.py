"""Column names shared by the readers and the operators."""

HAND_COLUMNS = [f"candidate_hand_{i}" for i in range(1, 8)]
DRAW_COLUMNS = [f"user_turn_{t}_cards_drawn" for t in range(1, 9)]
BOARD_TURNS = (3, 4, 5)
BOARD_COLUMNS = [f"user_turn_{t}_eot_user_lands_in_play" for t in BOARD_TURNS]
CARD_LIST_COLUMNS = HAND_COLUMNS + DRAW_COLUMNS + BOARD_COLUMNS

KEY_COLUMNS = ["draft_id", "match_number", "game_number"]
FLAG_COLUMNS = ["on_play", "won"]
COUNT_COLUMNS = ["num_mulligans", "opp_num_mulligans"]

# Every replay upload must carry these columns; a file whose header lacks one
# is rejected whole.
REQUIRED_COLUMNS = (
    ["draft_id", "match_number", "game_number", "on_play", "num_mulligans",
     "opp_num_mulligans", "won"]
    + CARD_LIST_COLUMNS
)

# Column order of the validated replay table.
INGESTED_COLUMNS = ["source_file"] + REQUIRED_COLUMNS
