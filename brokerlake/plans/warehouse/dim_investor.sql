-- uses: split_person_names, normalize_phones
SELECT inv_id, first_name, last_name, email, state_id, phone, annual_salary, curr_status
FROM investor_feeds
JOIN split_person_names USING (feed, row_key)
JOIN normalize_phones USING (inv_id, curr_status)
