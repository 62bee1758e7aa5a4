-- Login attempts at or after 2026-07-31 00:00 minus 30 days.
SELECT id, usuario, ip, quando, sucesso FROM tentativas WHERE quando >= TIMESTAMP '2026-07-31 00:00:00' - INTERVAL 30 DAY
