"""Default word lists. Every operator that uses one also accepts a custom list."""

# A message consisting of just one of these words is treated as filler.
STOP_WORDS = tuple("""
    a about above after again against ain all am an and are aren as at be because been before
    being below between both but by bye can couldn d did didn do does doesn doing don down during
    each few for from further had hadn has hasn have haven having he hello her here hers herself
    hey hi him himself his how i if in into is isn it its itself just ll lol m ma me mightn more
    most mustn my myself needn no nor not now o of off ok okay on once only or other our ours
    ourselves out over own re s same shan she should shouldn so some such t than thanks thankyou
    that the their theirs them themselves then there these they this those through thx to too
    under until up ve very was wasn we were weren what when where which while who whom why will
    with won wouldn y yeah yes you your yours yourself yourselves
    """.split())

# Commands and system terms that contribute to a chat's technical score.
TECHNICAL_TERMS = tuple("""
    apt apt-get awk bash cat cd chmod chown cp cron curl df docker dpkg du echo export find gcc
    git grep grub head ifconfig ip iptables journalctl kernel kill ln ls lsof make man mkdir
    mount mv nano netstat ping pip ps python rm scp sed service sh snap source ssh sudo systemctl
    tail tar top ufw umount unzip vim wget which zip
    """.split())

# Phrases that suggest the problem was solved.
RESOLUTION_PHRASES = (
    "fixed",
    "got it",
    "great",
    "perfect",
    "resolved",
    "solved",
    "success",
    "thank you",
    "thanks",
    "worked",
    "working",
    "works",
)

# Filler words that lower a chat's score.
FILLER_WORDS = (
    "haha",
    "hmm",
    "idk",
    "lol",
    "nope",
    "ok",
    "okay",
    "sure",
    "yeah",
    "yep",
)

# An answer containing any of these keywords counts as technically relevant.
RELEVANCE_KEYWORDS = (
    "/dev",
    "apt",
    "apt-get",
    "bash",
    "bin",
    "cat",
    "cd",
    "chmod",
    "chown",
    "click",
    "config",
    "curl",
    "dependency",
    "directory",
    "docker",
    "dpkg",
    "driver",
    "echo",
    "error",
    "etc",
    "file",
    "filesystem",
    "find",
    "folder",
    "fstab",
    "git",
    "gnome",
    "grep",
    "grub",
    "home",
    "ifconfig",
    "install",
    "kernel",
    "kill",
    "linux",
    "ls",
    "menu",
    "mkdir",
    "mount",
    "nano",
    "network",
    "open",
    "package",
    "panel",
    "partition",
    "path",
    "permission",
    "ping",
    "pip",
    "port",
    "properties",
    "python",
    "reboot",
    "repository",
    "restart",
    "right click",
    "rm",
    "root",
    "service",
    "settings",
    "socket",
    "ssh",
    "sudo",
    "systemctl",
    "tail",
    "tar",
    "terminal",
    "ubuntu",
    "uninstall",
    "unity",
    "update",
    "usr",
    "var",
    "version",
    "vim",
    "wget",
    "wifi",
)
