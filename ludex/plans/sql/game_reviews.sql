SELECT review_id, game_id, comment, rating FROM reviews
