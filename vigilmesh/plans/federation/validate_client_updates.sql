SELECT update_id, run_id, round_no, client_id, copies, status
FROM (${checked_updates})
