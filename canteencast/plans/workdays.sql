-- Site days classified as workdays.
SELECT site_id, date FROM classify_days WHERE day_class = 'workday'
