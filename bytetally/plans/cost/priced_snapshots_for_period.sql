-- uses: priced_history
SELECT * FROM priced_history WHERE observation_date BETWEEN DATE '2025-02-01' AND DATE '2025-04-30'
