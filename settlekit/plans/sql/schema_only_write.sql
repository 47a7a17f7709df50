-- An empty copy of user_cards.
SELECT * FROM user_cards WHERE false
