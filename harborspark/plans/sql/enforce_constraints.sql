-- uses: screened_messages
SELECT seq, verdict FROM screened_messages WHERE validity = 'valid'
