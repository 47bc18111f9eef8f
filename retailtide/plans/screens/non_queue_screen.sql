-- uses: confirmed_candidates
SELECT * EXCLUDE (screen) FROM confirmed_candidates WHERE screen = 'non_queue'
