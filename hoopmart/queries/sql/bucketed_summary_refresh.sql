-- uses: recurring_batch
SELECT * FROM recurring_batch
