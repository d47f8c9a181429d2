-- Each job's hold flag before, during and after a maintenance window.
select
    job_id,
    region_code,
    hold_flag as flag_before,
    if(hold_flag = '0', '1000', hold_flag) as flag_held,
    if(hold_flag = '1000', '0', hold_flag) as flag_released
from job_defs
