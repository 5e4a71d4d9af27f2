select seq, ts, mid, uid, vc, md, if(has_start, 'start', 'page') as log_kind, page_id,
       $text(err.error_code) as error_code, $text(err.msg) as msg
from valid_logs
where has_err
