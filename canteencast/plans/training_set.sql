-- People-to-meals training rows.
SELECT site_id, date, people_1130, meals_sold, split, test_week FROM training_rows
